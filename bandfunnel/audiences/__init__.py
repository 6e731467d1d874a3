"""Audience selection, profiling and export."""
