"""Jobs that ingest readings, clean them and publish them downstream."""
