-- uses: cleaned_records of service_requests
SELECT * EXCLUDE (raw) FROM cleaned_records
