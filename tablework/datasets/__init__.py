"""Cataloged datasets, each with a catalog entry, a data dictionary and records with one string cell per variable."""
