"""Small DuckDB SQL fragments shared by the reference SQL constants."""

from __future__ import annotations

# Microseconds in one hour.
HOUR_US = 3_600_000_000


def uuid_sql(namespace: str, expr: str) -> str:
    """Name-based UUID text (MD5, version-3 layout) of ``namespace`` and ``expr``."""
    h = f"md5('{namespace}' || chr(31) || ({expr}))"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-3' || substr({h}, 14, 3) || '-' || "
        f"substr('89ab', ((strpos('0123456789abcdef', substr({h}, 17, 1)) - 1) % 4) + 1, 1) || "
        f"substr({h}, 18, 3) || '-' || substr({h}, 21, 12))"
    )


def tenths_sql(num: str, den: str) -> str:
    """num / den rounded half away from zero to one decimal, in exact integer arithmetic."""
    return (f"(sign({num}) * ((20 * abs(CAST({num} AS HUGEINT)) + CAST({den} AS HUGEINT)) "
            f"// (2 * CAST({den} AS HUGEINT))) / 10.0)::DOUBLE")


def pct_sql(num: str, den: str) -> str:
    """num * 100 / den to one decimal, 0 when den is 0."""
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE {tenths_sql(f'(({num}) * 100)', den)} END"


def clean_sql(expr: str) -> str:
    return f"NULLIF(trim({expr}), '')"


def strip_zone_ts(expr: str) -> str:
    """ISO text -> TIMESTAMP with any zone designator dropped (NULL when not a date-time)."""
    iso = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
           r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
    return (f"CASE WHEN regexp_matches({expr}, '{iso}') THEN "
            f"TRY_CAST(regexp_replace({expr}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', '') AS TIMESTAMP) END")
