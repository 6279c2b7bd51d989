"""Structured Streaming jobs that incrementally update tables as usage arrives."""
