"""Structured Streaming jobs. Each job has its own checkpoint and resumes from it."""
