"""Turn messy sales records into reliable revenue figures with Apache Spark."""

__version__ = "0.2.0"
