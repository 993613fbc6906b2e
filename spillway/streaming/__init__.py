"""Continuous detectors on Structured Streaming."""
