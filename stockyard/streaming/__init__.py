"""Structured Streaming jobs fed by landing folders."""
