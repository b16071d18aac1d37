"""Helpers for string values and column names."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_suffix(name: Column, suffix: str) -> Column:
    """Check whether a file name ends with ``suffix``, ignoring case."""
    return F.lower(name).endswith(suffix.lower())


def match_key(text: Column | str) -> Column:
    """Normalise a string for matching: collapse repeated spaces, trim, and convert to upper case."""
    return F.upper(F.trim(F.regexp_replace(text, " {2,}", " ")))


def quoted(name: str) -> str:
    """Quote a column name, so that dots, spaces and brackets in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def make_column_names(raw_names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Convert names from the source data to unique, non-empty column names.

    Spark names are case-insensitive, so one that collides with an earlier or ``taken`` name gets ``_2``, ``_3``, ...
    """
    used, names = {name.lower() for name in taken}, []
    for name in raw_names:
        candidate, suffix = name or "_", 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        names.append(candidate)
    return names


def deduplicate_names(
    raw_names: Iterable[str], reserved: Iterable[str], taken: Iterable[str] = ()
) -> Iterator[str]:
    """Yield a file's column names, renaming only case-insensitive duplicates of earlier or ``taken`` names.

    A duplicate gets the smallest suffix (``.1``, ``.2``, ...) that makes it unique and avoids the ``reserved`` names.
    """
    reserved, used = {name.lower() for name in reserved}, {
        name.lower() for name in taken
    }
    for name in raw_names:
        if name.lower() in used:
            candidates = (f"{name}.{suffix}" for suffix in count(1))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in reserved and candidate.lower() not in used
            )
        used.add(name.lower())
        yield name
