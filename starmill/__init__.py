"""Build an audited, validated star schema on Spark from a shop's recurring CSV exports."""

__version__ = "0.1.0"
