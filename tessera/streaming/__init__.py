"""Structured Streaming versions of the jobs, with exactly-once outputs across restarts."""
