SELECT * REPLACE (timezone('UTC', date) AS date, timezone('UTC', ingest_ts) AS ingest_ts) FROM disk_readings
