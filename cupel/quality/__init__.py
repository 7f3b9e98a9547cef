"""Data quality checks: quality gates, load reports, profiling and reconciliation."""
