-- uses: silver_upsert, bottleneck_flags of silver_upsert
FROM bottleneck_flags
