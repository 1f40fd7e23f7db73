"""Incremental runs on Structured Streaming: the live ledger state and the arrival-driven refresh."""
