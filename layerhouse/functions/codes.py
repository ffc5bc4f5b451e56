"""Decoding of the raw one-letter codes into readable labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerhouse.functions.text import rtrim_spaces

# Label for any code that is not in a mapping, null and '' included.
UNKNOWN_LABEL = "n/a"

# Marital status codes and their labels.
MARITAL_LABELS: dict[str, str] = {"S": "Single", "M": "Married"}

# Gender codes and their labels.
GENDER_LABELS: dict[str, str] = {"F": "Female", "M": "Male"}


def decode(col: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN_LABEL) -> Column:
    """Map a raw code to its label; anything else, null included, gives ``default``.

    Codes are matched after removing trailing spaces and upper-casing, so
    ``'s'`` and ``'S '`` decode like ``'S'`` while ``' S'`` does not match.
    The result is never null.
    """
    code = F.upper(rtrim_spaces(F.col(col) if isinstance(col, str) else col))
    out = None
    for raw, label in mapping.items():
        out = (F.when(code == raw, F.lit(label)) if out is None
               else out.when(code == raw, F.lit(label)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def decode_marital_status(col: Column | str) -> Column:
    return decode(col, MARITAL_LABELS)


def decode_gender(col: Column | str) -> Column:
    return decode(col, GENDER_LABELS)
