"""The scoring service and the other Structured Streaming jobs."""
