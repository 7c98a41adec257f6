-- uses: cleaned_records of request_refetches
SELECT DISTINCT raw.refetch_id, raw.fetched_at, * EXCLUDE (raw) FROM cleaned_records
