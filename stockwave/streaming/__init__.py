"""Structured Streaming versions of the reports, restartable from their checkpoints."""
