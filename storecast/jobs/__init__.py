"""End-to-end jobs: extracts, landings, loads and the change-tracking upsert."""
