"""Structured Streaming ingest jobs with checkpointed, exactly-once file sinks."""
