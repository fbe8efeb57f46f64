"""Data tests.  Each returns its failing rows (an empty result passes).

Row-level rules are plain filters; key tests are one aggregation with
map-side partial counts, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.numbers import hours_between, round_tenths
from silverline.functions.times import ntz_timestamp

SYSTEM_NAME_PATTERN = r"^[a-z][a-z0-9_]*$"


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` held by more than one row (NULLs ignored), with ``n``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
            .where(F.col("n") > 1))


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repeated combinations of ``columns``; NULLs compare equal. Adds ``rows``."""
    return df.groupBy(*columns).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-null ``column`` that matches no parent ``field``."""
    keys = parent.select(F.col(field).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is outside ``values``; NULL passes."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values)))


def expression_is_true(df: DataFrame, expr: Column) -> DataFrame:
    """Rows where ``expr`` is false; NULL passes."""
    return df.where(~F.coalesce(expr, F.lit(True)))


def freshness_age(newest: Column, as_of: datetime) -> Column:
    """Hours from ``newest`` to ``as_of``, one decimal (negative when newer)."""
    return round_tenths(hours_between(ntz_timestamp(as_of), newest.cast("timestamp_ntz")))


def freshness_status(newest: Column, age_hours: Column, warn_hours: float = 36, error_hours: float = 72) -> Column:
    """'error' when there is no newest value or it is older than ``error_hours``, 'warn' past ``warn_hours``."""
    return (F.when(newest.isNull() | (age_hours > error_hours), F.lit("error"))
            .when(age_hours > warn_hours, F.lit("warn")).otherwise(F.lit("pass")))


def freshness(df: DataFrame, column: str, as_of: datetime, warn_hours: float = 36,
              error_hours: float = 72) -> DataFrame:
    """Grade the age of the newest ``column`` value: pass, warn or error.

    An empty table is an error.  Returns one row: newest, age_hours, status.
    """
    graded = df.agg(F.max(column).alias("newest")).withColumn("age_hours", freshness_age(F.col("newest"), as_of))
    return graded.withColumn("status", freshness_status(F.col("newest"), F.col("age_hours"), warn_hours, error_hours))


def calendar_gaps(df: DataFrame, column: str) -> DataFrame:
    """One row comparing the days between the first and last date with the rows present."""
    agg = df.agg(F.min(column).alias("first_date"), F.max(column).alias("last_date"),
                 F.count_distinct(column).alias("actual_days"))
    expected = F.coalesce(F.datediff("last_date", "first_date") + 1, F.lit(0)).cast("bigint")
    return (agg.withColumn("expected_days", expected)
            .withColumn("missing_days", F.col("expected_days") - F.col("actual_days"))
            .withColumn("passed", F.col("missing_days") == 0)
            .select("first_date", "last_date", "expected_days", "actual_days", "missing_days", "passed"))


def system_name_report(xref: DataFrame, column: str = "source_system") -> DataFrame:
    """Per system name: row count and whether it is lower case with underscores."""
    return xref.groupBy(column).agg(F.count("*").alias("rows")).withColumn(
        "valid", F.coalesce(F.col(column).rlike(SYSTEM_NAME_PATTERN), F.lit(False)))


def contract_report(df: DataFrame, contract: Sequence[tuple[str, str, int | None, bool]]) -> DataFrame:
    """Check a table against a declared contract in one aggregate.

    ``contract`` rows are (column, simple type name, max length or None,
    required).  Returns column_name, max_length, too_long, nulls, type_ok,
    passed.  Length is counted in Unicode code points.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for name, _typ, limit, _req in contract:
        if name in types:
            aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"))
            if limit is not None:
                aggs.append(F.count_if(F.length(F.col(name).cast("string")) > limit).alias(f"{name}__long"))
    stats = df.agg(*aggs) if aggs else spark.range(1).select()
    rows = []
    for name, typ, limit, req in contract:
        present = name in types
        nulls = F.col(f"{name}__nulls") if present else F.lit(None).cast("bigint")
        too_long = F.col(f"{name}__long") if present and limit is not None else F.lit(0).cast("bigint")
        type_ok = F.lit(present and types[name] == typ)
        passed = type_ok & (too_long == 0) & ((nulls == 0) if req else F.lit(True))
        rows.append(F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).cast("int").alias("max_length"),
            too_long.cast("bigint").alias("too_long"),
            nulls.cast("bigint").alias("nulls"),
            type_ok.alias("type_ok"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        ))
    return stats.select(F.inline(F.array(*rows)))


def check_report(df: DataFrame, rules: dict) -> DataFrame:
    """Run row-level rules over one table in a single aggregate and grade them.

    ``rules`` maps a check name to ``(severity, failing-row condition)``;
    a NULL condition passes.  Returns check_name, severity, failures,
    verdict and run_ok (no error verdict), one row per rule.
    """
    names = list(rules)
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}")
                      for i, (_sev, cond) in enumerate(rules[n] for n in names)])
    rows = F.array(*[graded(n, rules[n][0], F.col(f"_c{i}")) for i, n in enumerate(names)])
    return with_run_ok(counts.select(F.inline(rows)))


def with_run_ok(report: DataFrame) -> DataFrame:
    """Add ``run_ok`` (no check has an error verdict) to every row of a check report.

    The report has one row per check, so the unpartitioned window is tiny.
    """
    everything = Window.partitionBy()
    return report.withColumn("run_ok", ~F.max(F.col("verdict") == "error").over(everything))


def graded(name: str, severity: Column | str, failures: Column) -> Column:
    """A check-result struct: check_name, severity, failures, verdict."""
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return F.struct(
        F.lit(name).alias("check_name"),
        sev.alias("severity"),
        failures.cast("bigint").alias("failures"),
        F.when(failures == 0, F.lit("pass")).otherwise(sev).alias("verdict"),
    )
