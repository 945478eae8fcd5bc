"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes all available data and then stops, so it can be scheduled at any frequency.
Checkpoints are stored next to the output, and every micro-batch is idempotent on replay.
Watermarks are not used because late rows must be reported, never dropped.
"""
