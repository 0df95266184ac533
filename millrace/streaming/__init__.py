"""Structured Streaming jobs and helpers for exactly-once micro-batch processing."""
