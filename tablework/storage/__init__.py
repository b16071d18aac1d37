"""Atomic writes for output files and tables."""
