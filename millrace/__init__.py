"""Millrace: read partitioned event logs, archive them by route and hour, and keep track of offsets."""

__version__ = "0.1.0"
