"""Accounts by person, typed payloads, support profiles and first responses."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from silverline.operators.groups import connected_groups
from silverline.plans.accounts import account_values, group_accounts
from silverline.plans.common import materialize
from silverline.plans.support_profiles import first_response_performance, monthly_profiles, period_report
from silverline.plans.tickets import bronze_tickets, silver_full_load, silver_tickets
from tests.rows import ticket, tickets_df


def test_groups_equal_a_walk_through_the_links(spark):
    draw = random.Random(5)
    links = [(f"m{draw.randrange(300):03}", f"v{draw.randrange(260)}") for _ in range(330)]
    links += [(f"chain{i:03}", f"c{j}") for i in range(60) for j in (i, i + 1)] + [("alone", None)] + [(f"hub{i}", "hub") for i in range(200)]
    found = {r.member: r.group for r in connected_groups(
        spark.createDataFrame(links, "member string, value string"), lambda rows: materialize(spark, rows, "groups")).collect()}
    leader = {m: m for m, _ in links}
    while True:
        least = {}
        for m, v in links:
            least[v] = min(least.get(v, leader[m]), leader[m])
        now = {m: leader[m] for m in leader}
        for m, v in links:
            now[m] = min(now[m], least[v] if v else now[m])
        if now == leader:
            break
        leader = now
    assert found == leader


def test_accounts_meet_through_old_values_and_conflicts_show(spark):
    rows = [("1", "A@x.example ", None), ("1", "b@x.example", "E1"), (" 2", " ", "E1"), ("3", "c@x.example", ""), (None, "a@x.example", "E9")]
    users = spark.createDataFrame(rows, "id string, mail string, employee string")
    desk = spark.createDataFrame([(7, "a@x.example"), (8, None)], "id long, mail string")
    lower = F.lower(F.trim("mail"))
    values = account_values(users, "microsoft_365", "id", lower, F.col("employee")).unionByName(account_values(desk, "freshservice", "id", lower))
    found = {(r.source_system[0], r.source_user_id): (r.person_id, r.accounts, r.is_conflict) for r in group_accounts(values).collect()}
    person = ("freshservice:7", 3, True)
    assert found == {("m", "1"): person, ("m", "2"): person, ("f", "7"): person,
                     ("m", "3"): ("microsoft_365:3", 1, False), ("f", "8"): ("freshservice:8", 1, False)}


def test_profiles_of_longer_periods_stay_near_the_exact_figures(spark, sf01):
    silver = materialize(spark, silver_full_load(spark, sf01), "silver_tickets")
    report = {(r.period_type, r.period_start, r.group_id): r for r in period_report(monthly_profiles(silver)).collect()}
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at")) / 3.6e9
    for period in ("month", "quarter", "year"):
        exact = silver.groupBy(F.to_date(F.date_trunc(period, "created_at")).alias("start"), "group_id").agg(
            F.count("*").alias("tickets"), F.count_distinct("requester_id").alias("requesters"),
            F.sort_array(F.collect_list(F.when(F.col("status_label").isin("Resolved", "Closed"), hours))).alias("hours")).collect()
        assert len(exact) == sum(key[0] == period for key in report)
        for row in exact:
            found = report[period, row.start, row.group_id]
            assert (found.tickets, found.finished) == (row.tickets, len(row.hours))
            assert abs(found.requesters - row.requesters) <= max(2, 0.05 * row.requesters)
            for value, rank in ((found.median_hours, 0.5), (found.p90_hours, 0.9)):
                below, above = sum(h <= value for h in row.hours) if row.hours else 0, sum(h >= value for h in row.hours) if row.hours else 0
                assert below >= (rank - 0.02) * len(row.hours) and above >= (1 - rank - 0.02) * len(row.hours)


def test_first_responses_are_the_earliest_readable_ones(spark):
    rows, stats = [], []
    for number, group, due in ((1, 5, "2024-01-02T00:00:00"), (2, 5, "2024-01-01T02:00:00"), (3, None, None), (4, 6, "2023-01-01T00:00:00")):
        ticket(rows, f"t{number}", datetime(2024, 1, 3), id=number, status=2, group_id=group, created_at="2024-01-01T00:00:00", fr_due_by=due)
    for i, (number, at) in enumerate([(1, "2024-01-01T03:00:00Z"), (1, "2024-01-01T01:00:00"), (1, "not set"), (2, "2024-01-01T02:30:00"), (3, None)]):
        stats.append((f"s{i}", datetime(2024, 1, 1), json.dumps({"ticket_id": number, "first_responded_at": at})))
    silver = silver_tickets(bronze_tickets(tickets_df(spark, rows)), datetime(2024, 2, 1))
    found = {r.group_id: tuple(r)[2:] for r in first_response_performance(silver, tickets_df(spark, stats), datetime(2024, 2, 1)).collect()}
    assert found == {None: (4, 2, 2, 2, 50.0, 1.8), 5: (2, 2, 1, 1, 50.0, 1.8), 6: (1, 0, 0, 1, 0.0, None)}


@pytest.mark.parametrize("number, text", [("1.10", "1.10"), ("1e3", "1e3"), ("-0.50", "-0.50"), ("12", "12")])
def test_numbers_stay_as_written(spark, number, text):
    payload = '{"id": %s, "subject": "a: 1.5, \\"2.50\\" \\\\", "description": "%s"}' % (number, "x: 1.0 " * 5000)
    row = bronze_tickets(tickets_df(spark, [("a", datetime(2024, 1, 1), payload)])).first()
    assert (row.ticket_id, row.subject, row.description) == (text, 'a: 1.5, "2.50" \\', "x: 1.0 " * 5000)
