"""Structured Streaming jobs that keep published tables current as input files arrive."""
