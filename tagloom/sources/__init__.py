"""Readers and writers. All readers use explicit schemas rather than schema inference."""
