"""Sinks for plain tables, transactional tables, the offset ledger and the Avro archive."""
