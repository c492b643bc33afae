"""Management KPI reports: actuals against targets, trends and client hierarchy rollups."""
