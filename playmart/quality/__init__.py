"""Data quality checks and reports for the feeds, the catalog and the loaded tables."""
