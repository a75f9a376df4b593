"""Jobs: operators bound to a study folder, and multi-step runs (refresh, merge, ingest)."""
