"""Jobs that keep stored tables up to date: refresh, backfill, merge, export and publication."""
