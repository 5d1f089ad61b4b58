"""Structured Streaming jobs that incrementally update tables as scores, epochs and files arrive."""
