"""Data quality: pre-load validation of deliveries and post-build checks on models."""
