"""Small text expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines, returns).

    ``trim`` only removes spaces, so a URL ending in a newline would keep it.
    """
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def strip_chars(text: Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends of ``text``."""
    return F.btrim(text, F.lit(chars))


def is_blank(text: Column) -> Column:
    """True for empty text or text made only of (Unicode) white space."""
    return text.rlike(r"(?U)^\s*$")
