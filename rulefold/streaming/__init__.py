"""Structured Streaming jobs that incrementally update a target folder and resume after restarts."""
