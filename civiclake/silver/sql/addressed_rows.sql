-- uses: cleaned_records of service_requests
SELECT
    * EXCLUDE (raw),
    upper(
        regexp_replace(raw.incident_address, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    ) AS address
FROM cleaned_records
WHERE address <> ''
