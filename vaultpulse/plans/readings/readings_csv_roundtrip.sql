SELECT * EXCLUDE (ingest_ts) FROM (${utc_readings})
