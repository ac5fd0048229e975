"""Batch jobs that write tables: staging, full loads, incremental loads and exports."""
