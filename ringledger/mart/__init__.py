"""The hourly KPI mart: enrich and flag records, aggregate them by hour and output them as metrics."""
