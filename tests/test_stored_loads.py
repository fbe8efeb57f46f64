"""Tables kept up to date from new rows: partial merges, streams, daily KPIs, late versions, comparisons."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from silverline.plans.reconcile import differences
from silverline.plans.ticket_loads import (
    catch_up, landed_between, quarantine_of, refresh_daily_metrics, silver_of, stream_tickets, ticket_table, typed_versions,
)
from silverline.plans.tickets import bronze_tickets, daily_metrics, quarantined_tickets, silver_tickets
from silverline.session import run_folder
from silverline.sources.keyed import KeyedTable, VersionTable
from tests.rows import TICKET_SCHEMA, ticket, tickets_df

DAY = lambda n, hour=0: datetime(2024, 3, n, hour)


def files_of(root):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(root)
            for name in names if name.startswith("part-")}


def test_a_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], parts=8)
    assert table.read() is None
    stored = table.merge(spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v")))
    before, paths = files_of(tmp_path), set(stored.inputFiles())
    merged = table.merge(spark.createDataFrame([(3, "new"), (1000, None)], "k long, v string"), load="second")
    assert {r.k: r.v for r in merged.collect()} == {**{k: "old" for k in range(100)}, 3: "new", 1000: None}
    assert len(set(merged.inputFiles()) - paths) <= 2 and len(paths & set(merged.inputFiles())) >= 6
    assert all(files_of(tmp_path)[name] == time for name, time in before.items())
    again = table.merge(spark.createDataFrame([(3, "other")], "k long, v string"), load="second")
    assert again.where("v = 'other'").isEmpty() and table.read(before="second").count() == 100
    assert KeyedTable(spark, str(tmp_path), ["k"]).merge(merged.limit(0)).count() == 101


def test_a_failed_merge_leaves_the_table_as_it_was(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], parts=2)
    table.merge(spark.range(10).select(F.col("id").alias("k")))
    with pytest.raises(Exception, match="broken"):
        table.merge(spark.range(5).select(F.col("id").alias("k")), lambda old, new: new.where(F.raise_error(F.lit("broken")).isNull()))
    assert table.read().count() == 10


def versions():
    """Made-up ticket versions: bad values, ids written differently, late and repeated rows."""
    rows = []
    full = lambda ab_id, emitted, number, status, created=1, updated=None, **more: ticket(
        rows, ab_id, emitted, id=number, status=status, priority=3, created_at=f"2024-03-{created:02}T08:00:00Z",
        updated_at=f"2024-03-{updated or emitted.day:02}T09:30:00Z", **more)
    full("a1", DAY(1, 9), 7, 2)
    full("a2", DAY(4), "007", 4, updated=3)
    full("a3", DAY(8), "+7", 2, created=2)
    full("b1", DAY(2), 8, 2, created=2)
    full("b2", DAY(6), 8, 5, created=2, due_by="not set")
    full("c1", DAY(3), 9, 5, created=3)
    full("c2", DAY(9), 9, 5, created=3, updated=2)
    full("d1", DAY(5), 10, 3, created=5, is_escalated=True)
    ticket(rows, "e1", DAY(5), subject="no id")
    ticket(rows, "f1", DAY(7), id=11, status=4, updated_at="2024-03-07T00:00:00")
    return rows + rows[3:5]


def comparable(rows, *drop):
    return sorted(map(str, rows.drop(*drop).collect()))


def test_streamed_tickets_equal_the_full_load_in_any_order(spark, tmp_path):
    raw, root = versions(), str(tmp_path)
    expected = silver_tickets(bronze_tickets(tickets_df(spark, raw)), DAY(10))
    for rows in (raw[6:], raw[:3], [], raw[3:6]):
        if rows:
            tickets_df(spark, rows).write.mode("append").parquet(f"{root}/landing")
        stream_tickets(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", TICKET_SCHEMA, max_files=1).awaitTermination()
    stored = ticket_table(spark, f"{root}/table").read()
    assert comparable(silver_of(stored), "_silver_loaded_at") == comparable(expected, "_silver_loaded_at")
    assert {r.ticket_id for r in quarantine_of(stored).collect()} == {"8"} == {
        r.ticket_id for r in quarantined_tickets(bronze_tickets(tickets_df(spark, raw))).collect()}
    # A micro-batch that is tried again, or a stream without its checkpoint, changes nothing.
    stream_tickets(spark, f"{root}/landing", f"{root}/table", f"{root}/another", TICKET_SCHEMA).awaitTermination()
    assert comparable(ticket_table(spark, f"{root}/table").read()) == comparable(stored)


def test_daily_metrics_from_changes_equal_a_full_rebuild(spark, tmp_path):
    raw, root = tickets_df(spark, versions()), str(tmp_path)
    total, since = {}, None
    for run_at in (DAY(3), DAY(6), DAY(7), DAY(11)):
        new = landed_between(typed_versions(raw), since, run_at)
        changes = refresh_daily_metrics(spark, new, root, run_at).collect()
        full = daily_metrics(silver_tickets(bronze_tickets(landed_between(raw, None, run_at)), run_at), run_at)
        assert comparable(KeyedTable(spark, f"{root}/daily_metrics", ["metric_date"]).read()) == comparable(full)
        for row in changes:
            total[row.metric_date] = total.get(row.metric_date, 0) + row.open_ticket_backlog
        assert {day: n for day, n in total.items() if n} == {r.metric_date: r.open_ticket_backlog for r in full.collect() if r.open_ticket_backlog}
        assert comparable(refresh_daily_metrics(spark, new, root, run_at)) == sorted(map(str, changes))
        since = run_at
    assert spark.read.parquet(f"{root}/tickets/rows").count() <= raw.count()  # no load wrote the tickets of another again


def test_daily_loads_store_versions_without_a_shuffle(spark, tmp_path, monkeypatch):
    plans, add = [], VersionTable.add

    def planned(table, rows, load=None):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return add(table, rows, load)

    monkeypatch.setattr(VersionTable, "add", planned)
    raw = tickets_df(spark, versions())
    for since, run_at in ((None, DAY(6)), (DAY(6), DAY(11))):
        refresh_daily_metrics(spark, landed_between(typed_versions(raw), since, run_at), str(tmp_path), run_at)
    assert len(plans) == 2 and not any("Exchange" in plan or "Sort" in plan for plan in plans)


def test_late_versions_are_loaded_once(spark, tmp_path):
    raw, root = tickets_df(spark, versions()), str(tmp_path)
    runs = [catch_up(spark, landed_between(typed_versions(raw), None, at), root, at) for at in (DAY(5), DAY(11))]
    rows = {r._airbyte_ab_id: r for run in runs for r in run.collect()}
    assert sum(run.count() for run in runs) == len(rows) == 10
    assert {k for k, r in rows.items() if r.is_late} == {"c2", "e1"}  # the mark is 09:30 on the third
    assert (rows["c2"].hours_behind, rows["c2"].is_current, rows["e1"].is_current, rows["b1"].is_current) == (24.0, True, False, True)
    again = catch_up(spark, typed_versions(raw), root, DAY(11))
    assert comparable(again) == comparable(runs[1])
    assert comparable(silver_of(ticket_table(spark, f"{root}/tickets").read()), "_silver_loaded_at") == comparable(
        silver_tickets(bronze_tickets(raw), DAY(11)), "_silver_loaded_at")
    assert spark.read.parquet(f"{root}/tickets/rows").count() == len(rows)  # and is written once


def test_differences_name_records_and_columns(spark):
    rows = [(k, f"v{k}", None if k % 2 else k) for k in range(500)]
    changed = [r for r in rows if r[0] != 5] + [(900, "x", 1)]
    changed[1], changed[2] = (1, "V1", None), (2, None, None)
    folder = run_folder(spark, "compared")
    for name, own in (("a", changed), ("b", rows)):
        spark.createDataFrame(own, "k long, text string, n long").write.parquet(f"{folder}/{name}")
    found = differences("t", spark.read.parquet(f"{folder}/a"), spark.read.parquet(f"{folder}/b"), "k").collect()
    assert {(r.record_key, r.problem, tuple(r.differing_columns)) for r in found} == {
        ("1", "different", ("text",)), ("2", "different", ("n", "text")), ("5", "missing", ()), ("900", "extra", ())}


def test_only_differing_records_are_compared_by_column(spark):
    folder = run_folder(spark, "compared")
    rows = spark.range(60_000).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    rows.write.parquet(f"{folder}/b")
    rows.withColumn("text", F.when(F.col("k") % 20 != 7, F.col("text"))).write.parquet(f"{folder}/a")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "2MB")  # less than the tables, more than the records that differ
        found = differences("t", spark.read.parquet(f"{folder}/a"), spark.read.parquet(f"{folder}/b"), "k")
        assert {tuple(r.differing_columns) for r in found.collect()} == {("text",)} and found.count() == 3000
        final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "SortMergeJoin" not in final and "BroadcastHashJoin" in final
    finally:
        spark.conf.set(limit, before)
