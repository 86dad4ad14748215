"""Structured Streaming jobs: sliding hashtag trends and running counts with restart."""
