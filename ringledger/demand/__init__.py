"""Demand and capacity analytics: wait times, caller patience, volume anomalies, concurrency and staffing."""
