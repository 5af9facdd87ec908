"""Jobs that maintain state and alert tables, and update them when late readings arrive."""
