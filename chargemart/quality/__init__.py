"""Read-only data quality checks for deliveries, staged rows, constraints and cross-layer reconciliation."""
