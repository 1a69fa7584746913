"""Data sinks: tables that stay consistent when a write fails or is retried."""
