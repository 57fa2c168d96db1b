"""The star schema: staging and current-state views, dimensions and sales facts."""
