"""Replay-safe sinks, storage layout and the micro-batch streaming jobs."""
