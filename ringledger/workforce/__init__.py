"""Workforce analytics: operator workload, occupancy and consultation rankings."""
