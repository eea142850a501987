"""End-to-end jobs composed from the operators: ingest and batch export."""
