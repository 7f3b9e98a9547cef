"""Audit reports on the platform's system tables: spend, query history, pipeline runs and external access."""
