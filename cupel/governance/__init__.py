"""Data governance: access control, column masks, row filters, data sharing, retention and PII exposure."""
