"""Structured Streaming jobs for the live payment stream and its monitoring metrics."""
