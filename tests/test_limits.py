"""Values and settings at their limits: time zones, wide codes and long durations."""

import json
import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from silverline.functions.numbers import micros_to_hours, sum_micros
from silverline.operators.incremental import after_watermark, high_water_mark
from silverline.plans.tickets import bronze_tickets, current_versions, quarantine_from_current, silver_tickets
from silverline.sources.store import read_if_exists

AS_OF = datetime(2025, 1, 1)


@pytest.fixture
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_mark_of_zoneless_times_ignores_the_local_zone(spark, new_york):
    rows = spark.createDataFrame([("2024-05-01 10:00:00",), ("2024-05-01 12:00:00",)], "t string").select(F.col("t").cast("timestamp_ntz"))
    mark = high_water_mark(rows.where("t < '2024-05-01 11:00:00'"), "t")
    assert after_watermark(rows, "t", mark).count() == 1


def test_a_code_beyond_its_column_is_quarantined(spark):
    # made-up tickets; the second has a status code of more than 32 bits
    raw = spark.createDataFrame(
        [(f"r{i}", json.dumps({"id": i, "status": code, "created_at": "2024-01-01T00:00:00Z"})) for i, code in ((1, 2), (2, 2**40))],
        "_airbyte_ab_id string, _airbyte_data string").withColumn("_airbyte_emitted_at", F.lit("2024-01-02").cast("timestamp_ntz"))
    bronze = bronze_tickets(raw)
    assert [r.ticket_id for r in silver_tickets(bronze, AS_OF).collect()] == [1]
    assert [r.ticket_id for r in quarantine_from_current(current_versions(bronze)).collect()] == ["2"]


def test_summed_durations_pass_64_bits(spark):
    rows = spark.range(4).select(F.lit(2**62).alias("us"))
    hours = rows.agg(micros_to_hours(sum_micros(F.col("us")))).first()[0]
    assert float(hours) == pytest.approx(2**64 / 3.6e9)


def test_only_a_missing_path_means_no_table(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "x.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_exists(spark, str(tmp_path / "broken")).count()
