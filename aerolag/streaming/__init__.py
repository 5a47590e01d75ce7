"""Structured Streaming jobs that keep tables up to date as flights and predictions arrive."""
