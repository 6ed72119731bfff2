"""Structured Streaming versions of the loads and reports, which resume from their checkpoints."""
