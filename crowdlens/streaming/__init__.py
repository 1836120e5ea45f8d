"""Structured Streaming jobs: the cycle service, the post feed and the feed's consumers."""
