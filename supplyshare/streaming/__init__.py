"""Structured Streaming jobs that keep landed contracts and KPIs current."""
