"""Maintenance of the daily history table and analysis of its SMART attributes."""
