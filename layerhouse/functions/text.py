"""String cleansing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, no-break spaces and inner spaces stay; an all-space value becomes
    ``''`` and null stays null.  Spark's one-argument ``trim`` removes exactly
    the space character, so this is that call with the intent named.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)


def rtrim_spaces(col: Column | str) -> Column:
    """Strip trailing U+0020 spaces only."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)
