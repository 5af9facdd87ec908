"""Load and validate CSV export files, and send their lines as posts."""
