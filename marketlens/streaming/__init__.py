"""Structured Streaming jobs that keep the keyed tables current from the topics."""
