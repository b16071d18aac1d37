"""Streaming jobs that incrementally update stored tables.

Arbitrarily late data is accepted, so watermarks cannot be used to close windows. Each job therefore keeps only
streaming state that is calendar-bounded or strictly required, and persists the rest in its stored table.
"""
