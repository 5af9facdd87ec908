"""Disk-health analytics for storage vaults, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
