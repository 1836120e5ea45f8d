"""Social-post analytics on Apache Spark: tagging, author profiles, signals and feeds."""

__version__ = "0.1.0"
