SELECT o.*, r.run_id, r.location_id, r.source, r.fetched_at
FROM ({{ingest_payloads_batch}}) o
JOIN (SELECT DISTINCT response_id, run_id, location_id, source, fetched_at FROM responses) r ON r.response_id = o.obs_id
