"""Histories and failure rates of individual disks and disk models."""
