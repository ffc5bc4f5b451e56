"""Column helpers built from Spark's own expressions (no Python UDFs)."""

from layerhouse.functions.codes import GENDER_LABELS, MARITAL_LABELS, UNKNOWN_LABEL, decode, decode_gender, decode_marital_status
from layerhouse.functions.text import trim_spaces
from layerhouse.functions.timing import elapsed_seconds, elapsed_seconds_utc, timer_message

__all__ = [
    "GENDER_LABELS", "MARITAL_LABELS", "UNKNOWN_LABEL", "decode", "decode_gender",
    "decode_marital_status", "trim_spaces", "elapsed_seconds",
    "elapsed_seconds_utc", "timer_message",
]
