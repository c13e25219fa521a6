"""Streaming jobs that incrementally update tables as feed messages and files arrive."""
