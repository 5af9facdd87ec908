"""Queries over all typed readings: data exchange, event ordering and arrival rates."""
