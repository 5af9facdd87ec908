SELECT DISTINCT * EXCLUDE (reading_id, ingest_ts) FROM (${utc_readings})
