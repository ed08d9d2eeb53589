"""Restartable Structured Streaming jobs and the replay-safe sinks they write to."""
