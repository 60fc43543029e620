"""Structured Streaming jobs. Every sink is idempotent, so a replayed batch changes nothing."""
