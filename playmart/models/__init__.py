"""Models trained on the log and the catalog, each with an evaluation metric."""
