"""Structured Streaming jobs that incrementally update the reports as files arrive."""
