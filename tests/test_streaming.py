"""Streaming loads: order does not matter, restarts resume, reruns change nothing."""

from datetime import datetime

import pytest

from silverline.plans.staff import bronze_users, staff_golden_record
from silverline.plans.tickets import bronze_tickets, current_versions, quarantine_from_current, silver_tickets
from silverline.streaming.loads import compact, newest_tickets, newest_users, stream_newest, streamed_rows, write_batch
from tests.rows import TICKET_SCHEMA, USER_SCHEMA, ticket, tickets_df, user, users_df
from tests.test_tickets import base

AS_OF = datetime(2025, 1, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def load(spark, root, rows, newest, schema, checkpoint="checkpoint"):
    """Land ``rows`` as one file, if any, and stream what is new."""
    if rows is not None:
        rows.coalesce(1).write.mode("append").parquet(f"{root}/landing")
    stream_newest(spark, f"{root}/landing", f"{root}/rows", f"{root}/{checkpoint}", schema, newest, max_files=1).awaitTermination()
    return streamed_rows(spark, f"{root}/rows")


@pytest.mark.parametrize("newest_first", [True, False])
def test_ticket_stream_equals_the_full_load(spark, tmp_path, newest_first):
    rows = []
    ticket(rows, "a2", datetime(2024, 6, 5), **base(1, status=4))
    ticket(rows, "b2", datetime(2024, 6, 5), **base(2, due_by="not set"))   # a made-up bad current version
    ticket(rows, "a1", datetime(2024, 6, 4), **base(1, status=3))
    ticket(rows, "b1", datetime(2024, 6, 4), **base(2))
    ticket(rows, "c1", datetime(2024, 6, 4), **base(3))
    waves = [rows[:2], rows[2:]] if newest_first else [rows[2:], rows[:2]]
    for wave in [*waves, None]:
        stored = load(spark, tmp_path, wave and tickets_df(spark, wave), newest_tickets, TICKET_SCHEMA)
    streamed = bronze_tickets(stored)
    silver = silver_tickets(streamed, AS_OF)
    assert rows_of(silver) == rows_of(silver_tickets(bronze_tickets(tickets_df(spark, rows)), AS_OF))
    assert {r["ticket_id"]: r["status_code"] for r in silver.collect()} == {1: 4, 3: 2}
    bad = quarantine_from_current(current_versions(streamed)).collect()
    assert [(r["ticket_id"], r["bad_fields"][0]["bad_value"]) for r in bad] == [("2", "not set")]


@pytest.mark.parametrize("newest_first", [True, False])
def test_staff_stream_equals_the_full_load(spark, tmp_path, newest_first):
    newer, older = [], []
    user(newer, datetime(2024, 3, 1), "r2", "a", jobTitle="Lead", manager='{"id": "boss"}')
    user(newer, datetime(2024, 3, 1), "r5", "gone", userType="Guest")   # was a member before
    user(older, datetime(2024, 1, 1), "r1", "a", jobTitle="Junior")
    user(older, datetime(2024, 1, 1), "r3", "boss")
    user(older, datetime(2024, 1, 1), "r4", "gone")
    for wave in (newer, older) if newest_first else (older, newer):
        stored = load(spark, tmp_path, users_df(spark, wave), newest_users, USER_SCHEMA)
    staff = staff_golden_record(bronze_users(stored), AS_OF)
    assert rows_of(staff) == rows_of(staff_golden_record(bronze_users(users_df(spark, older + newer)), AS_OF))
    assert {r["ms_graph_id"]: r["job_title"] for r in staff.collect()} == {"a": "Lead", "boss": "Engineer"}


def test_a_batch_writes_only_its_rows_and_a_new_checkpoint_adds_to_the_table(spark, tmp_path):
    first, second = [], []
    ticket(first, "a1", datetime(2024, 6, 4), **base(1, status=3))
    ticket(first, "b1", datetime(2024, 6, 4), **base(2))
    first.append(("broken", datetime(2024, 6, 4), '{"id": 7, "sub'))   # a made-up truncated payload
    ticket(second, "a2", datetime(2024, 6, 5), **base(1, status=4))
    assert load(spark, tmp_path, tickets_df(spark, first), newest_tickets, TICKET_SCHEMA).count() == 3
    assert load(spark, tmp_path, tickets_df(spark, second), newest_tickets, TICKET_SCHEMA).count() == 4
    assert load(spark, tmp_path, None, newest_tickets, TICKET_SCHEMA).count() == 4
    again = load(spark, tmp_path, None, newest_tickets, TICKET_SCHEMA, checkpoint="another")
    assert again.count() == 8 and newest_tickets(again).count() == 3
    compact(spark, f"{tmp_path}/rows", newest_tickets, f"{tmp_path}/compacted")
    assert rows_of(streamed_rows(spark, f"{tmp_path}/compacted")) == rows_of(newest_tickets(again))


def test_a_retried_batch_replaces_its_first_attempt(spark, tmp_path):
    rows = []
    ticket(rows, "a1", datetime(2024, 6, 4), **base(1))
    for _ in range(2):
        write_batch(tickets_df(spark, rows), str(tmp_path), "s", 0)
    assert streamed_rows(spark, str(tmp_path)).count() == 1
