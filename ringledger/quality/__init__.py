"""Data quality checks for records that the mart would misattribute, miscount or omit."""
