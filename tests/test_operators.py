"""Generic operators and column functions on tiny hand-made frames."""

import re
from datetime import date, datetime

from pyspark.sql import functions as F

from silverline.functions import decode, name_uuid, percent, round_tenths, surrogate_key
from silverline.functions.casting import cast_contract
from silverline.functions.codes import STATUS_LABELS
from silverline.operators.incremental import (
    EPOCH,
    after_watermark,
    high_water_mark,
    incremental_entity,
    insert_missing,
    merge_upsert,
    replace_by_key,
)
from silverline.operators.joins import combine_rows, lookup
from silverline.operators.profile import profile_nulls, value_counts
from silverline.operators.quality import (
    accepted_values,
    calendar_gaps,
    check_report,
    expression_is_true,
    relationships,
    unique,
    unique_combination,
)
from silverline.operators.timeseries import fill_calendar, running_total


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_merge_takes_batch_nulls_keeps_preserved_and_never_deletes(spark):
    stored = spark.createDataFrame([(1, "a", "x", 10), (2, "b", "y", 20)], "k int, v string, keep string, n int")
    batch = spark.createDataFrame([(1, None, "new", 11), (3, "c", "z", 30)], "k int, v string, keep string, n int")
    out = merge_upsert(stored, batch, ["k"], preserve=["keep"])
    assert rows(out, "k", "v", "keep", "n") == [(1, None, "x", 11), (2, "b", "y", 20), (3, "c", "z", 30)]
    again = merge_upsert(out, batch, ["k"], preserve=["keep"])
    assert rows(again, "k", "v", "keep", "n") == rows(out, "k", "v", "keep", "n")


def test_replace_and_insert_only(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert rows(replace_by_key(stored, batch, ["k"]), "k", "v") == [(1, "a"), (2, "B"), (3, "C")]
    assert rows(insert_missing(stored, batch, ["k"]), "k", "v") == [(1, "a"), (2, "b"), (3, "C")]


def test_watermark_is_strict_and_empty_store_reads_all(spark):
    src = spark.createDataFrame([(1, datetime(2024, 1, 1)), (2, datetime(2024, 1, 2))], "k int, t timestamp")
    empty = src.limit(0)
    assert high_water_mark(None, "t") == EPOCH and high_water_mark(empty, "t") == EPOCH
    mark = high_water_mark(src.where("k = 1"), "t")
    assert rows(after_watermark(src, "t", mark), "k") == [(2,)]


def test_incremental_entity_two_batches_equal_one_full_load(spark):
    raw = spark.createDataFrame(
        [(1, "a", datetime(2024, 1, 1)), (1, "b", datetime(2024, 1, 3)), (2, "c", datetime(2024, 1, 2)),
         (3, "d", datetime(2024, 1, 4))], "id int, v string, t timestamp")

    def contract(df):
        return df.select("id", F.upper("v").alias("v"), F.col("t").alias("src_t"))

    order = [F.col("t").desc()]
    full = incremental_entity(raw, None, ["id"], "t", order, contract, "src_t")
    first = incremental_entity(raw.where(F.col("t") <= datetime(2024, 1, 2)), None, ["id"], "t", order, contract, "src_t")
    second = incremental_entity(raw, first, ["id"], "t", order, contract, "src_t")
    assert rows(second, "id", "v") == rows(full, "id", "v") == [(1, "B"), (2, "C"), (3, "D")]


def test_cast_contract_splits_rejects(spark):
    df = spark.createDataFrame([("k1", "12", "true", "2024-01-01T00:00:00Z"), ("k2", "1.5", "yes", "nope"),
                                ("k3", None, "FALSE", None)], "key string, n string, b string, t string")
    typed, rejects = cast_contract(df, {"n": "bigint", "b": "boolean", "t": "timestamp_ntz"}, "key")
    assert rows(typed, "key", "n", "b") == [("k1", 12, True), ("k3", None, False)]
    assert rows(rejects, "key", "field", "bad_value") == [("k2", "b", "yes"), ("k2", "n", "1.5"), ("k2", "t", "nope")]


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", "x"), (None, "c", "x"), (None, "c", "x")],
                               "k int, s string, p string")
    assert rows(unique(df, "k"), "k", "n") == [(1, 2)]
    assert rows(unique_combination(df, ["k", "s"]), "k", "s", "rows") == [(None, "c", 2)]
    assert rows(accepted_values(df, "p", ["y"]), "s") == [("b",), ("c",), ("c",)]
    assert expression_is_true(df, F.col("k") > 0).count() == 0
    parent = spark.createDataFrame([("a",)], "s string")
    assert rows(relationships(df, "s", parent, "s"), "s") == [("b",), ("c",), ("c",)]
    report = {r["check_name"]: r for r in check_report(df, {
        "k_not_null": ("error", F.col("k").isNull()), "p_set": ("warn", F.col("p").isNull())}).collect()}
    assert (report["k_not_null"]["failures"], report["k_not_null"]["verdict"]) == (2, "error")
    assert (report["p_set"]["verdict"], report["p_set"]["run_ok"]) == ("warn", False)


def test_calendar_fill_running_total_and_gaps(spark):
    per_day = spark.createDataFrame([(date(2024, 1, 1), 2), (date(2024, 1, 4), 1), (date(2024, 1, 9), 5)],
                                    "day date, n long")
    filled = fill_calendar(per_day, "day", date(2024, 1, 5), ["n"], name="d")
    assert rows(filled, "d", "n") == [(date(2024, 1, d), v) for d, v in ((1, 2), (2, 0), (3, 0), (4, 1), (5, 0))]
    totals = running_total(filled, "d", "n", "cum")
    assert [r["cum"] for r in totals.orderBy("d").collect()] == [2, 2, 2, 3, 3]
    gap = calendar_gaps(per_day, "day").first()
    assert (gap["expected_days"], gap["actual_days"], gap["missing_days"], gap["passed"]) == (9, 3, 6, False)
    empty = calendar_gaps(per_day.limit(0), "day").first()
    assert (empty["expected_days"], empty["passed"]) == (0, True)
    assert fill_calendar(per_day, "day", date(2023, 12, 31), ["n"]).count() == 0


def test_exact_rounding_percent_and_codes(spark):
    df = spark.createDataFrame([(23, 80), (0, 0), (1, 3)], "n long, d long")
    assert [r[0] for r in df.select(percent(F.col("n"), F.col("d"))).collect()] == [28.8, 0.0, 33.3]
    dec = spark.createDataFrame([("0.25",), ("-0.25",), ("0.35",)], "x string").select(
        round_tenths(F.col("x").cast("decimal(10,2)")))
    assert [r[0] for r in dec.collect()] == [0.3, -0.3, 0.4]
    codes = spark.createDataFrame([(2,), (99,), (None,)], "c int").select(decode(F.col("c"), STATUS_LABELS))
    assert [r[0] for r in codes.collect()] == ["Open", "Unknown", "Unknown"]


def test_keys_are_deterministic(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    out = df.select(name_uuid("staff", F.col("k")).alias("u"), surrogate_key("sys", F.col("k")).alias("s")).collect()
    again = df.select(name_uuid("staff", F.col("k")).alias("u")).collect()
    assert [r["u"] for r in out] == [r["u"] for r in again] and out[0]["u"] != out[1]["u"]
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-3[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", r["u"]) for r in out)
    nulls = spark.createDataFrame([(None,)], "k string").select(surrogate_key("sys", F.col("k"))).first()[0]
    assert nulls is None


def test_lookup_spreads_nulls_without_matching_them(spark):
    facts = spark.createDataFrame([(i, None if i % 2 else "a") for i in range(10)], "id int, key string")
    dim = spark.createDataFrame([("a", "A"), ("\u0000null:1", "trap")], "k string, v string")
    out = lookup(facts, F.col("key"), dim, "k", {"v": "val"}, spread_by=F.col("id"))
    assert out.count() == 10
    assert rows(out.where(F.col("key").isNull()), "val") == [(None,)] * 5
    assert rows(out.where(F.col("key").isNotNull()), "val") == [("A",)] * 5


def test_profiles_and_row_combination(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, "x")], "a int, b string")
    prof = {r["column_name"]: r for r in profile_nulls(df).collect()}
    assert (prof["a"]["non_null"], prof["b"]["null_pct"], prof["a"]["total_rows"]) == (2, 33.3, 3)
    vc = rows(value_counts(df, ["b"], count_name="n"), "field", "value", "n")
    assert vc == [("b", "x", 2), ("b", None, 1)]
    one = combine_rows(df.agg(F.count("*").alias("n")), df.agg(F.max("b").alias("m"))).collect()
    assert [(r["n"], r["m"]) for r in one] == [(3, "x")]


def test_spine_densify_envelopes_ranges_and_audit(spark):
    from silverline.operators.incremental import with_audit
    from silverline.operators.profile import profile_ranges
    from silverline.operators.timeseries import date_spine, densify
    from silverline.sources.landing import land_envelope, land_flat

    days = spark.createDataFrame([(date(2024, 1, 2),), (date(2024, 1, 4),)], "d date")
    spine = date_spine(days, F.col("d"), date(2024, 1, 5), name="day")
    assert [r["day"] for r in spine.orderBy("day").collect()] == [date(2024, 1, d) for d in (2, 3, 4, 5)]
    assert date_spine(days, F.col("d"), date(2023, 1, 1)).count() == 0
    counts = spark.createDataFrame([(date(2024, 1, 4), 7)], "d date, n long")
    dense = densify(spine, "day", [(counts, "d")], ["n"])
    assert rows(dense, "day", "n") == [(date(2024, 1, 2), 0), (date(2024, 1, 3), 0), (date(2024, 1, 4), 7),
                                       (date(2024, 1, 5), 0)]
    recs = spark.createDataFrame([("a", 1, ["x"])], "id string, n int, tags array<string>")
    env = land_envelope(recs, F.col("id"), F.lit(datetime(2024, 1, 1))).first()
    assert (env["_airbyte_raw_id"], env["_airbyte_data"]) == ("a", '{"id":"a","n":1,"tags":["x"]}')
    flat = land_flat(recs, F.col("id"), F.lit(datetime(2024, 1, 1)))
    assert flat.columns == ["_airbyte_raw_id", "_airbyte_extracted_at", "_airbyte_meta", "id", "n", "tags"]
    ranges = profile_ranges(spark.createDataFrame([(1,), (5,)], "x int"), ["x"]).first()
    assert (ranges["min_x"], ranges["max_x"]) == (1, 5)
    stamped = with_audit(recs, datetime(2025, 1, 1)).first()
    assert stamped["_loaded_at"] == stamped["_updated_at"] == datetime(2025, 1, 1)


def test_presentation_order_and_stop_on_error(spark):
    import pytest

    from silverline.plans.builds import stop_on_error
    from silverline.plans.common import CheckFailed
    from silverline.plans.reports import ordered_daily, ordered_sla

    sla = spark.createDataFrame([(date(2024, 1, 1), "week", 1, None), (date(2024, 1, 1), "week", None, None),
                                 (date(2024, 2, 1), "month", None, "c")],
                                "period_start date, period_type string, group_id int, category string")
    assert [(r[1], r[2]) for r in ordered_sla(sla).collect()] == [("month", None), ("week", None), ("week", 1)]
    daily = spark.createDataFrame([(date(2024, 1, 2),), (date(2024, 1, 1),)], "metric_date date")
    assert [r[0] for r in ordered_daily(daily).collect()] == [date(2024, 1, 1), date(2024, 1, 2)]
    ok = spark.createDataFrame([("a", "pass")], "check_name string, verdict string")
    assert stop_on_error(ok) is ok
    with pytest.raises(CheckFailed):
        stop_on_error(spark.createDataFrame([("a", "error")], "check_name string, verdict string"))


def test_salted_lookup_matches_plain_lookup(spark):
    facts = spark.createDataFrame([(i, "hot" if i % 3 else (None if i % 2 else f"k{i % 5}")) for i in range(300)],
                                  "id int, key string")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(5)], "k string, v string")
    plain = lookup(facts, F.col("key"), dim, "k", {"v": "val"})
    salted = lookup(facts, F.col("key"), dim, "k", {"v": "val"}, spread_by=F.col("id"), salt=8)
    assert salted.columns == plain.columns
    assert rows(salted, "id", "key", "val") == rows(plain, "id", "key", "val")
