"""Deterministic keys: hashed surrogate keys and name-based UUIDs.

Identifiers are derived from natural keys rather than drawn at random, so
re-running a load (or retrying a failed task) mints the same IDs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(system: Column | str, native_id: Column) -> Column:
    """Lower-case hex MD5 of ``system || '||' || native_id`` (NULL if either is NULL)."""
    sys_col = F.lit(system) if isinstance(system, str) else system
    return F.md5(F.concat(sys_col, F.lit("||"), native_id.cast("string")))


def name_uuid(namespace: str, *parts: Column) -> Column:
    """UUID text (version 3 layout, MD5 based) derived from a namespace and key parts."""
    h = F.md5(F.concat_ws("\u001f", F.lit(namespace), *[p.cast("string") for p in parts]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
