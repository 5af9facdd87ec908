"""The three windowed vault queries and the reports built on them."""
