"""Column expressions: cleaning, decoding, keys, casts and arithmetic.

Every helper returns a built-in Spark ``Column`` expression, so it stays
inside whole-stage code generation; none is a Python UDF.
"""

from silverline.functions.text import (
    active_flag,
    clean_text,
    first_json_array_item,
    json_field_id,
    normalize_email,
    pick_phone,
)
from silverline.functions.codes import (
    PRIORITY_LABELS,
    SOURCE_LABELS,
    STATUS_LABELS,
    decode,
)
from silverline.functions.keys import name_uuid, surrogate_key
from silverline.functions.numbers import hours_between, percent, round_tenths
from silverline.functions.casting import (
    bool_from_text,
    bool_text_ok,
    long_from_text,
    long_text_ok,
    ntz_from_iso,
    iso_text_ok,
)
from silverline.functions.json import is_json_object, json_has_key, json_text_members

__all__ = [
    "active_flag", "clean_text", "first_json_array_item", "json_field_id",
    "normalize_email", "pick_phone", "PRIORITY_LABELS", "SOURCE_LABELS",
    "STATUS_LABELS", "decode", "name_uuid", "surrogate_key", "hours_between",
    "percent", "round_tenths", "bool_from_text", "bool_text_ok",
    "long_from_text", "long_text_ok", "ntz_from_iso", "iso_text_ok",
    "json_text_members", "json_has_key", "is_json_object",
]
