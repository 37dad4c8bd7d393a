"""Structured Streaming jobs for the clickstream feed."""
