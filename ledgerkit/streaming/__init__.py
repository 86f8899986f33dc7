"""Structured Streaming jobs: keep the ledger, summary and quarantine current as rows land."""
