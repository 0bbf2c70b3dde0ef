"""Product ingestion: fetching by key, dead-letter handling, validation, export and catalog upserts."""
