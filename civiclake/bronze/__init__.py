"""Bronze layer: raw feed records stored unchanged as JSON pages, and ingestion audits."""
