"""Reports on legacy platform records, which already include direction and report name columns."""
