"""JSON helpers over text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A number with a fraction or an exponent after a colon, which the JSON functions would write anew (1.10 as 1.1).
_DECIMAL = r":\s*-?[0-9]+(\.|[eE])"
#: A string, or a number outside of strings.
_STRING_OR_NUMBER = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"|(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'


def numbers_as_text(json_text: Column) -> Column:
    """The JSON text with its numbers quoted if any has a fraction or an exponent, so that they stay as written."""
    quoted = F.regexp_replace(json_text, _STRING_OR_NUMBER, '"$1$2"')
    return F.when(json_text.rlike(_DECIMAL), quoted).otherwise(json_text)


def json_text_members(json_text: str, names: Sequence[str]) -> Column:
    """Top-level members as text columns named like the keys, parsed once; numbers are as written.

    ``json_tuple`` is a generator, so filters on the extracted members stay
    above it and the payload is never parsed twice.
    """
    return F.json_tuple(numbers_as_text(F.col(json_text)), *names).alias(*names)


def is_json_object(text: Column) -> Column:
    """True when the whole text is one valid JSON object, with nothing after it."""
    items = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))  # the object and the item added here
    return F.coalesce(F.ltrim(text).startswith("{") & (items == 2), F.lit(False))


def json_has_key(json_text: Column, key: str) -> Column:
    """True when the JSON object has the top-level key (even with a null value)."""
    return F.array_contains(F.json_object_keys(json_text), key)
