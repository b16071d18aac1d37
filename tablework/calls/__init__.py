"""The emergency call log: one row per unit dispatched to a call, with dates and timestamps stored as strings."""
