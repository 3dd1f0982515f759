"""Structured Streaming jobs: training progress and streaming scoring."""
