"""Profiling and cleaning of the raw export, whose 39 columns are unvalidated strings."""
