"""Strict text-to-type casts with an explicit "castable" test.

A value is *bad* when it is present but not castable; the silver loads
quarantine such rows instead of failing the run or silently nulling them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_PATTERN = r"^[+-]?[0-9]+$"
_ISO_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def long_text_ok(txt: Column) -> Column:
    """True when the text is an optionally signed integer that fits 64 bits."""
    return txt.rlike(_INT_PATTERN) & txt.try_cast("bigint").isNotNull()


def long_from_text(txt: Column) -> Column:
    """64-bit integer from text; NULL when absent or not castable."""
    return F.when(txt.rlike(_INT_PATTERN), txt.try_cast("bigint"))


def bool_text_ok(txt: Column) -> Column:
    """True for ``true``/``false`` in any case."""
    return F.lower(txt).isin("true", "false")


def bool_from_text(txt: Column) -> Column:
    """Boolean from ``true``/``false`` text in any case; NULL otherwise."""
    low = F.lower(txt)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def iso_text_ok(txt: Column) -> Column:
    """True for an ISO 8601 date-time (zone optional)."""
    return txt.rlike(_ISO_PATTERN) & txt.try_cast("timestamp_ntz").isNotNull()


def ntz_from_iso(txt: Column) -> Column:
    """Local date-time of ISO 8601 text with any zone designator dropped."""
    return F.when(txt.rlike(_ISO_PATTERN), txt.try_cast("timestamp_ntz"))


_KINDS = {"bigint": (long_text_ok, long_from_text), "boolean": (bool_text_ok, bool_from_text),
          "timestamp_ntz": (iso_text_ok, ntz_from_iso)}


def cast_contract(df, contract: dict, key: str):
    """Cast text columns to a contract, returning (typed rows, rejects).

    ``contract`` maps column -> 'bigint' | 'int' | 'boolean' | 'timestamp_ntz'
    (other columns pass through).  A row with a present but uncastable
    value is left out of the typed rows; the rejects hold one row per
    (``key``, field, bad value).
    """
    from pyspark.sql import functions as F

    checks = []
    for col, typ in contract.items():
        ok = _KINDS["bigint" if typ == "int" else typ][0]
        checks.append(F.struct(F.lit(col).alias("field"), F.col(col).alias("bad_value"),
                               (F.col(col).isNotNull() & ~F.coalesce(ok(F.col(col)), F.lit(False))).alias("_bad")))
    flagged = df.withColumn("_bad", F.filter(F.array(*checks), lambda s: s["_bad"]))
    typed_cols = []
    for c in df.columns:
        if c in contract:
            typ = contract[c]
            cast = _KINDS["bigint" if typ == "int" else typ][1](F.col(c))
            typed_cols.append((cast.cast("int") if typ == "int" else cast).alias(c))
        else:
            typed_cols.append(F.col(c))
    typed = flagged.where(F.size("_bad") == 0).select(*typed_cols)
    rejects = flagged.where(F.size("_bad") > 0).select(key, F.explode("_bad").alias("_b")).select(
        key, F.col("_b.field").alias("field"), F.col("_b.bad_value").alias("bad_value"))
    return typed, rejects
