"""End-to-end jobs: full load, upserts, landing feeds, refreshes and the query set."""
