"""Readers for the monitored inputs and the rule catalogue."""
