"""Structured Streaming jobs that incrementally update warehouse tables.

Records can arrive weeks late and must not be dropped, so no job sets a watermark. Spark's state
store is only used for aggregates that are much smaller than the stream. Where the state would be as
large as the stream itself, the job reads the affected date partitions of its own table instead.
"""
