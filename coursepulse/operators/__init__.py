"""DataFrame operators shared by batch backfills and streaming jobs."""
