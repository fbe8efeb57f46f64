"""Staff identity rules on hand-made directory rows."""

from datetime import datetime

from pyspark.sql import functions as F

from silverline.plans.staff import (
    bronze_users,
    dim_staff,
    staff_email_duplicates,
    staff_golden_record,
    staff_manager_orphans,
    staff_xref,
)
from tests.rows import user, users_df

AS_OF = datetime(2025, 1, 1)
T0 = datetime(2024, 1, 1, 6, 0, 0)
T1 = datetime(2024, 2, 1, 6, 0, 0)
T2 = datetime(2024, 3, 1, 6, 0, 0)


def full(spark, rows, as_of=AS_OF):
    return staff_golden_record(bronze_users(users_df(spark, rows)), as_of)


def by_id(df):
    return {r["ms_graph_id"]: r for r in df.collect()}


def test_newest_row_decides_before_filters(spark):
    rows = []
    user(rows, T0, "r1", "a", userType="Member")
    user(rows, T1, "r2", "a", userType="Guest")
    assert "a" not in by_id(full(spark, rows))


def test_filters_are_case_sensitive_and_null_type_kept(spark):
    rows = []
    user(rows, T0, "r1", "lower-guest", userType="guest")
    user(rows, T0, "r2", "null-type", userType=None)
    user(rows, T0, "r3", "lower-ext", userPrincipalName="x#ext#@example.com")
    user(rows, T0, "r4", "upper-ext", userPrincipalName="y#EXT#@example.com")
    user(rows, T0, "r5", "no-upn", userPrincipalName=None)
    got = by_id(full(spark, rows))
    assert set(got) == {"lower-guest", "null-type", "lower-ext"}


def test_email_falls_back_to_principal_and_is_normalized(spark):
    rows = []
    user(rows, T0, "r1", "a", mail="   ", userPrincipalName=" A@X.com ")
    user(rows, T0, "r2", "b", mail=" Mixed@Example.COM ")
    got = by_id(full(spark, rows))
    assert got["a"]["email"] == "a@x.com"
    assert got["b"]["email"] == "mixed@example.com"


def test_newest_account_wins_a_shared_email(spark):
    rows = []
    user(rows, T0, "r1", "old", mail="shared@example.com")
    user(rows, T1, "r2", "new", mail="SHARED@example.com")
    assert set(by_id(full(spark, rows))) == {"new"}


def test_padded_ids_are_trimmed_before_dedupe(spark):
    rows = []
    user(rows, T0, "r1", " a ", jobTitle="Old")
    user(rows, T1, "r2", "a", jobTitle="New")
    got = by_id(full(spark, rows))
    assert list(got) == ["a"] and got["a"]["job_title"] == "New"


def test_ties_on_extraction_time_break_on_record_id(spark):
    rows = []
    user(rows, T0, "r1", "a", jobTitle="Lower")
    user(rows, T0, "r9", "a", jobTitle="Higher")
    assert by_id(full(spark, rows))["a"]["job_title"] == "Higher"


def test_phone_choice(spark):
    rows = []
    user(rows, T0, "r1", "m", mobilePhone=" 555 ", businessPhones='["100"]')
    user(rows, T0, "r2", "empty", mobilePhone=" ", businessPhones="[]")
    user(rows, T0, "r3", "nullitem", businessPhones="[null]")
    user(rows, T0, "r4", "blank", businessPhones='[" "]')
    user(rows, T0, "r5", "first", businessPhones='[" 100-1 ", "200-1"]')
    user(rows, T0, "r6", "none", businessPhones=None)
    got = {k: v["phone"] for k, v in by_id(full(spark, rows)).items()}
    assert got == {"m": "555", "empty": None, "nullitem": None, "blank": "", "first": "100-1", "none": None}


def test_active_flag_is_false_only_for_exact_false(spark):
    rows = []
    user(rows, T0, "r1", "n", accountEnabled=None)
    user(rows, T0, "r2", "upper", accountEnabled="FALSE")
    user(rows, T0, "r3", "f", accountEnabled="false")
    got = {k: v["is_active"] for k, v in by_id(full(spark, rows)).items()}
    assert got == {"n": True, "upper": True, "f": False}


def test_manager_resolution_full_load(spark):
    rows = []
    user(rows, T0, "r1", "boss")
    user(rows, T0, "r2", "worker", manager='{"id": " boss "}')
    user(rows, T0, "r3", "lost", manager='{"id": "nobody"}')
    got = by_id(full(spark, rows))
    assert got["worker"]["manager_staff_id"] == got["boss"]["staff_id"]
    assert got["lost"]["manager_staff_id"] is None


def test_incremental_keeps_ids_and_load_time_and_takes_nulls(spark):
    rows = []
    user(rows, T0, "r1", "a", jobTitle="Engineer")
    user(rows, T0, "r2", "boss")
    stored = full(spark, rows, as_of=datetime(2024, 1, 2))
    batch = []
    user(batch, T0, "r1", "a", jobTitle="Engineer")          # at the mark: skipped
    user(batch, T1, "r3", "a", jobTitle=None)                # update with a NULL title
    user(batch, T1, "r4", "c", manager='{"id": "boss"}')     # new, manager only stored
    user(batch, T1, "r5", "d", manager='{"id": "c"}')        # new, manager in the batch
    merged = staff_golden_record(bronze_users(users_df(spark, batch)), AS_OF, existing=stored)
    before, after = by_id(stored), by_id(merged)
    assert after["a"]["staff_id"] == before["a"]["staff_id"]
    assert after["a"]["_loaded_at"] == before["a"]["_loaded_at"]
    assert after["a"]["_updated_at"] != before["a"]["_updated_at"]
    assert after["a"]["job_title"] is None
    assert after["c"]["manager_staff_id"] == before["boss"]["staff_id"]
    assert after["d"]["manager_staff_id"] == after["c"]["staff_id"]
    assert set(after) == {"a", "boss", "c", "d"}


def test_row_at_high_water_mark_is_skipped(spark):
    rows = []
    user(rows, T1, "r1", "a", jobTitle="Stored")
    stored = full(spark, rows)
    late = []
    user(late, T1, "r0", "a", jobTitle="Late at mark")
    user(late, T0, "r2", "b")
    merged = staff_golden_record(bronze_users(users_df(spark, late)), AS_OF, existing=stored)
    got = by_id(merged)
    assert got["a"]["job_title"] == "Stored" and "b" not in got


def test_member_turned_guest_keeps_stale_row_incrementally(spark):
    rows = []
    user(rows, T0, "r1", "a")
    stored = full(spark, rows)
    later = []
    user(later, T1, "r2", "a", userType="Guest")
    merged = staff_golden_record(bronze_users(users_df(spark, later)), AS_OF, existing=stored)
    assert "a" in by_id(merged)


def test_merging_the_same_batch_twice_changes_nothing(spark):
    rows = []
    user(rows, T0, "r1", "a")
    user(rows, T1, "r2", "b", manager='{"id": "a"}')
    once = full(spark, rows)
    twice = staff_golden_record(bronze_users(users_df(spark, rows)), AS_OF, existing=once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_duplicate_emails_across_batches_are_reported(spark):
    rows = []
    user(rows, T0, "r1", "a", mail="same@example.com")
    stored = full(spark, rows)
    batch = []
    user(batch, T1, "r2", "b", mail="same@example.com")
    merged = staff_golden_record(bronze_users(users_df(spark, batch)), AS_OF, existing=stored)
    dups = staff_email_duplicates(merged).collect()
    assert [(r["email"], r["records"], list(r["ms_graph_ids"])) for r in dups] == [("same@example.com", 2, ["a", "b"])]
    assert staff_manager_orphans(merged).count() == 0


def test_dimension_full_name_and_manager(spark):
    rows = []
    user(rows, T0, "r1", "boss", displayName="The Boss")
    user(rows, T0, "r2", "half", surname=None, manager='{"id": "boss"}')
    dim = {r["ms_graph_id"]: r for r in dim_staff(full(spark, rows)).collect()}
    assert dim["half"]["full_name"] is None
    assert dim["boss"]["full_name"] == "Givenboss Familyboss"
    assert dim["half"]["manager_display_name"] == "The Boss"
    assert dim["half"]["manager_email"] == "boss@example.com"


def test_xref_is_insert_only(spark):
    rows = []
    user(rows, T0, "r1", "a")
    staff = full(spark, rows)
    first = staff_xref(staff, AS_OF)
    again = staff_xref(staff.withColumn("staff_id", F.lit("changed")), datetime(2026, 1, 1), existing=first)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    key = first.first()["surrogate_key"]
    import hashlib
    assert key == hashlib.md5(b"microsoft_365||a").hexdigest()
