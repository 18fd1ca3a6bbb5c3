"""Incremental jobs over arriving tickets."""
