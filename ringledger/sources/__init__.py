"""Readers and writers for input tables, warehouse tables, CSV files and relational databases."""
