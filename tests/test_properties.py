"""Properties: exact rounding, partition independence, layer invariants."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverline.functions import percent
from silverline.functions.numbers import micros_to_hours, round_tenths
from silverline.plans import checks, tickets


def _tenths(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=200),
       st.lists(st.integers(-10**13, 10**13), min_size=1, max_size=200))
def test_percent_and_hours_round_half_away_from_zero(spark, pairs, micros):
    df = spark.createDataFrame(pairs, "n long, d long").select(percent(F.col("n"), F.col("d")).alias("p"), "n", "d")
    for r in df.collect():
        expected = 0.0 if r["d"] == 0 else _tenths(Decimal(r["n"]) * 100 / Decimal(r["d"]))
        assert r["p"] == expected
    hours = spark.createDataFrame([(m,) for m in micros], "us long").select(
        "us", round_tenths(micros_to_hours(F.col("us"))).alias("h"))
    for r in hours.collect():
        exact = Decimal(r["us"]) / Decimal(3_600_000_000)
        sign = -1 if exact < 0 else 1
        assert r["h"] == sign * _tenths(abs(exact))


def test_results_do_not_depend_on_shuffle_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outputs = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            silver = tickets.silver_full_load(spark, sf01).drop("_silver_loaded_at")
            sla = tickets.sla_performance_job(spark, sf01)
            outputs.append((sorted(map(tuple, silver.collect())), sorted(map(str, sla.collect()))))
        assert outputs[0] == outputs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_layers_reconcile_and_calendar_is_gap_free(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        recon = checks.layer_reconciliation_job(spark, folder).first()
        assert recon["balanced"] is True
        assert checks.daily_calendar_gaps_job(spark, folder).first()["passed"] is True
        assert checks.sla_grain_unique_job(spark, folder).count() == 0
        assert all(r["passed"] for r in checks.gold_expression_checks_job(spark, folder).collect())
