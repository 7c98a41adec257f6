"""Silver layer: one typed row per raw record, partitioned by creation date."""
