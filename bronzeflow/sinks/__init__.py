"""Batch writers: JSON, CSV and table output in the topic/subscription/date layout."""
