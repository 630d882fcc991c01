"""Structured Streaming jobs: the word count, its changelogs, windows and copies."""
