"""Contact-centre analytics on Spark: an hourly KPI mart, its maintenance jobs and related reports."""

__version__ = "0.1.0"
