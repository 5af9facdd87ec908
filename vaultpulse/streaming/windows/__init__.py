"""Jobs that aggregate readings over event-time windows."""
