"""Structured Streaming pipelines over the journey facts and the ledger, with restart-safe sinks."""
