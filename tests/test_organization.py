"""Reporting lines, merged staff and what was known at a ticket's creation, on small made-up rows."""

import random
from datetime import datetime, timedelta

from silverline.config import AS_OF
from silverline.operators.hierarchy import reporting_lines
from silverline.operators.timeseries import sums_before
from silverline.plans import demand, organization, staff
from silverline.plans.common import materialize
from silverline.plans.history import staff_states
from tests.rows import user, users_df

DAY = [datetime(2024, 3, d) for d in range(1, 11)]


def brute_force(parents: dict) -> dict:
    chains = {}
    for person in parents:
        chain, at = [], parents[person]
        while at is not None and at not in chain:
            chain.append(at)
            at = parents[at]
        chains[person] = (chain, at is not None)
    return {p: (None if caught else len(chain), None if caught else (chain or [p])[-1], p in chain,
                sum(p in c for other, (c, _) in chains.items() if other != p)) for p, (chain, caught) in chains.items()}


def lines_of(spark, parents: dict) -> dict:
    links = spark.createDataFrame(list(parents.items()), "id string, parent string")
    found = reporting_lines(links, lambda rows: materialize(spark, rows, "lines")).collect()
    assert len(found) == len(parents)
    return {r.id: (r.level, r.top, r.in_loop, r.below) for r in found}


def test_reporting_lines_equal_a_walk_up_every_chain(spark):
    # A chain of eleven, a person who is their own manager, a loop of three with two chains that lead into it.
    parents = {"c0": None, **{f"c{i}": f"c{i - 1}" for i in range(1, 12)}, "self": "self", "under": "self",
               "l1": "l2", "l2": "l3", "l3": "l1", "t1": "l2", "t2": "t1", "t3": "l3"}
    assert lines_of(spark, parents) == brute_force(parents)
    chance = random.Random(5)
    people = [f"p{i}" for i in range(60)]
    mixed = {p: None if chance.random() < 0.1 else chance.choice(people) for p in people}
    assert lines_of(spark, mixed) == brute_force(mixed)
    assert lines_of(spark, {}) == {}


def test_merging_twice_changes_nothing(spark):
    rows = []
    user(rows, DAY[0], "r1", "old", mail="same@example.com")
    user(rows, DAY[0], "r2", "report", manager='{"id": "old"}')
    early = staff.staff_golden_record(staff.bronze_users(users_df(spark, rows)), DAY[1])
    later = []
    user(later, DAY[2], "r3", "new", mail="same@example.com", manager='{"id": "report"}')
    members = materialize(spark, staff.staff_golden_record(staff.bronze_users(users_df(spark, later)), AS_OF, existing=early), "members")
    retired = organization.retired_staff(members)
    assert [(r.ms_graph_id, r.kept_ms_graph_id) for r in retired.collect()] == [("old", "new")]
    merged = materialize(spark, organization.without_retired(members, retired), "merged")
    found = {r.ms_graph_id: (r.manager_ms_graph_id, r.retired_ms_graph_ids) for r in organization.merged_people(merged, retired).collect()}
    assert found == {"new": ("report", ["old"]), "report": ("new", [])}
    again = organization.retired_staff(merged)
    assert again.isEmpty()
    assert organization.without_retired(merged, again).exceptAll(merged).isEmpty()


def test_department_spells_cover_all_time_once(spark):
    rows = []
    for day, department in ((0, "IT"), (1, " IT "), (3, None), (5, "Sales")):
        user(rows, DAY[day], f"r{day}", "p1", department=department)
    spells = demand.department_spells(staff_states(staff.bronze_users(users_df(spark, rows + rows)))).collect()
    assert sorted([(r.department, r.since, r.until) for r in spells], key=lambda r: r[1] or datetime.min) == [
        ("IT", None, DAY[3]), (None, DAY[3], DAY[5]), ("Sales", DAY[5], None)]


def test_sums_before_leave_out_the_instant_itself(spark):
    day = 86_400_000_000
    events = [("a", 5, 1), ("a", 5, 2), ("a", day - 1, 4), ("a", day, 8), ("a", 3 * day, 16), ("b", 1, 32)]
    asked = [("a", at) for at in (4, 5, 6, day, day + 1, 2 * day, 3 * day, 9 * day)] + [("b", -day), ("c", 7)]
    found = sums_before(spark.createDataFrame(events, "k string, at long, n long"), spark.createDataFrame(asked, "k string, at long"), "k", "at", ["n"])
    assert {(r.k, r.at): r.n for r in found.collect()} == {
        (k, at): sum(n for key, then, n in events if key == k and then < at) for k, at in asked}


def test_ticket_features_see_no_future(spark):
    t = datetime(2024, 5, 1)
    hours = lambda n: t + timedelta(hours=n)
    silver = spark.createDataFrame([
        (1, 7, 1, hours(0), hours(10), "Closed"), (2, 7, 1, hours(10), None, "Open"), (3, 7, 1, hours(10), hours(5), "Resolved"),
        (4, None, 1, hours(11), None, "Closed"), (5, 7, None, hours(730), None, "Unknown"), (6, 7, 1, hours(730), None, "Pending"),
        (7, 7, 1, None, hours(1), "Closed"),
    ], "ticket_id long, requester_id long, group_id long, created_at timestamp_ntz, updated_at timestamp_ntz, status_label string")
    found = {r.ticket_id: tuple(r)[2:] for r in demand.ticket_features(silver).collect()}
    assert found == {
        1: (0, 0, 0, None, 10.0), 2: (1, 1, 1, -5.0, None), 3: (1, 1, 1, -5.0, -5.0), 4: (None, None, 1, 2.5, None),
        5: (3, 2, None, None, None), 6: (3, 2, 1, 10.0, None)}
