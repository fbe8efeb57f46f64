"""Text cleaning helpers used by the silver models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def normalize_email(mail: Column | str, fallback: Column | str) -> Column:
    """Non-blank mail, else the fallback (principal name); trimmed and lower-cased."""
    return F.lower(F.trim(F.coalesce(clean_text(mail), _col(fallback))))


def first_json_array_item(json_text: Column | str) -> Column:
    """First element of a JSON array held as text; NULL for NULL, ``[]`` or ``[null]``."""
    return F.get(F.from_json(_col(json_text), "array<string>"), 0)


def pick_phone(mobile: Column | str, business_phones_json: Column | str) -> Column:
    """Non-blank mobile, else the trimmed first business phone.

    The business phone is trimmed but not nulled, so ``[" "]`` yields ``''``.
    """
    return F.coalesce(clean_text(mobile), F.trim(first_json_array_item(business_phones_json)))


def active_flag(c: Column | str) -> Column:
    """False only for the exact text ``false``; anything else, NULL included, is true."""
    return ~_col(c).cast("string").eqNullSafe(F.lit("false"))


def json_field_id(json_text: Column | str) -> Column:
    """Cleaned ``id`` member of a JSON object held as text."""
    return clean_text(F.get_json_object(_col(json_text), "$.id"))
