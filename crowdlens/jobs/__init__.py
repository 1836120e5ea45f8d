"""Batch jobs that maintain the post and profile tables."""
