"""Structured Streaming jobs: the merge-on-read change stream and the unread notification counter."""
