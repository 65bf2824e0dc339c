"""Structured Streaming jobs over file sources. Late-arriving rows are never dropped."""
