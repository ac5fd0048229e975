"""Load, validate and analyse the star schema of a music streaming service on Apache Spark."""

__version__ = "0.1.0"
