"""Readers of the input tables and of raw exports."""
