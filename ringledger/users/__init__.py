"""User and product pipelines: sample data, CSV ingestion, database extracts and the summary by sex."""
