-- uses: page_records, cleaned_records of page_records
SELECT raw.run_id, raw.file_name, * EXCLUDE (raw) FROM cleaned_records
