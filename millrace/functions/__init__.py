"""Column expressions for timestamps, records, envelopes, offset documents and archive paths."""
