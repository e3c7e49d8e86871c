"""Brute-force reference implementation that shares no code with the library and does not use Spark."""
