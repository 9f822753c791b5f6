"""Structured Streaming jobs over arriving corpus, poll-station and tax-return lines."""
