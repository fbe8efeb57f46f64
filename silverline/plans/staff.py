"""Staff identity: directory users -> one golden record per person.

Order matters and follows the source model: (1) newest row per trimmed
directory ID, (2) only then drop guests, external principals and rows
without an ID or principal name, (3) newest survivor per normalized
email, then clean the fields and resolve the manager.  ``staff_id`` is a
name-based UUID of the directory ID, so it is stable across full loads,
incremental loads and retries; a merge also keeps any stored ID.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.config import AS_OF, INCREMENTAL_CUTOVER, SYSTEM_DIRECTORY
from silverline.functions import (
    active_flag,
    clean_text,
    json_field_id,
    name_uuid,
    normalize_email,
    surrogate_key,
)
from silverline.functions.text import first_json_array_item
from silverline.functions.times import utc_timestamp
from silverline.operators.dedupe import latest_per_key
from silverline.operators.incremental import after_watermark, high_water_mark, insert_missing, merge_upsert
from silverline.operators.joins import lookup
from silverline.operators.quality import not_null, unique
from silverline.plans.common import materialize, publish, require_empty
from silverline.session import run_folder, use_utc
from silverline.sources.keyed import KeyedTable
from silverline.sources.raw import read_raw
from silverline.sources.store import append_rows

# Raw directory field -> bronze column name (the view renames, never casts).
USER_FIELD_NAMES = [
    ("_airbyte_raw_id", "_airbyte_raw_id"),
    ("_airbyte_extracted_at", "_airbyte_extracted_at"),
    ("_airbyte_meta", "_airbyte_meta"),
    ("id", "user_id"),
    ("givenName", "given_name"),
    ("surname", "surname"),
    ("displayName", "display_name"),
    ("mail", "mail"),
    ("userPrincipalName", "user_principal_name"),
    ("mailNickname", "mail_nickname"),
    ("jobTitle", "job_title"),
    ("department", "department"),
    ("companyName", "company_name"),
    ("employeeId", "employee_id"),
    ("officeLocation", "office_location"),
    ("mobilePhone", "mobile_phone"),
    ("businessPhones", "business_phones"),
    ("streetAddress", "street_address"),
    ("city", "city"),
    ("state", "state"),
    ("postalCode", "postal_code"),
    ("country", "country"),
    ("userType", "user_type"),
    ("preferredLanguage", "preferred_language"),
    ("accountEnabled", "account_enabled"),
    ("manager", "manager"),
    ("createdDateTime", "created_date_time"),
    ("lastPasswordChangeDateTime", "last_password_change"),
    ("identities", "identities"),
]

# The bronze columns published by the directory-user view.
BRONZE_USER_COLUMNS = [
    "_airbyte_raw_id", "_airbyte_extracted_at", "user_id", "given_name", "surname",
    "display_name", "mail", "user_principal_name", "job_title", "department",
    "employee_id", "mobile_phone", "business_phones", "user_type", "account_enabled",
    "manager", "last_password_change",
]

STAFF_COLUMNS = [
    "staff_id", "ms_graph_id", "erp_employee_id", "email", "first_name", "last_name",
    "display_name", "job_title", "department", "manager_staff_id", "phone", "is_active",
    "_source_updated_at", "_loaded_at", "_updated_at",
]

XREF_COLUMNS = ["surrogate_key", "id", "staff_id", "source_system", "source_user_id", "_loaded_at", "_updated_at"]


def bronze_users(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """snake_case view of raw directory users: renames only, no casts or cleaning.

    A field the landed table lacks (the manager is not always requested)
    appears as NULL text.
    """
    present = set(raw.columns)
    cols = []
    for src, dst in USER_FIELD_NAMES:
        if columns is not None and dst not in columns:
            continue
        cols.append(F.col(f"`{src}`").alias(dst) if src in present else F.lit(None).cast("string").alias(dst))
    return raw.select(*cols)


def _newest_first():
    return [F.col("_airbyte_extracted_at").desc_nulls_last(), F.col("_airbyte_raw_id").desc_nulls_last()]


def _phone(df: DataFrame):
    bp = df.schema["business_phones"].dataType
    first = F.get(F.col("business_phones"), 0) if isinstance(bp, T.ArrayType) else first_json_array_item(F.col("business_phones"))
    return F.coalesce(clean_text("mobile_phone"), F.trim(first))


def internal_only(users: DataFrame) -> DataFrame:
    """Drop rows without an ID or principal name, external (``#EXT#``) principals and guests.

    Both tests are case-sensitive; a NULL user type is kept.  Apply only
    after the newest row per person has been chosen.
    """
    upn = F.col("user_principal_name")
    return users.where(F.col("ms_graph_id").isNotNull() & upn.isNotNull() & ~upn.contains("#EXT#")
                       & ~F.col("user_type").eqNullSafe("Guest"))


def internal_users(bronze: DataFrame) -> DataFrame:
    """Steps 1-3: newest row per key, internal members only, newest per email.

    Rows without an ID are removed before the dedupe: they would form one
    giant NULL group whose winner is dropped anyway, so removing them early
    changes no result and avoids a hot partition.
    """
    keyed = bronze.withColumn("ms_graph_id", F.trim("user_id")).where(F.col("ms_graph_id").isNotNull())
    internal = internal_only(latest_per_key(keyed, ["ms_graph_id"], _newest_first()))
    with_email = internal.withColumn("email", normalize_email("mail", "user_principal_name"))
    return latest_per_key(with_email, ["email"], _newest_first())


def clean_staff_fields(users: DataFrame) -> DataFrame:
    """Typed, cleaned staff fields plus the manager's directory ID."""
    return users.select(
        "ms_graph_id",
        clean_text("employee_id").alias("erp_employee_id"),
        "email",
        clean_text("given_name").alias("first_name"),
        clean_text("surname").alias("last_name"),
        clean_text("display_name").alias("display_name"),
        clean_text("job_title").alias("job_title"),
        clean_text("department").alias("department"),
        json_field_id(F.col("manager")).alias("_manager_graph_id"),
        _phone(users).alias("phone"),
        active_flag("account_enabled").alias("is_active"),
        F.col("_airbyte_extracted_at").alias("_source_updated_at"),
    )


def written_batch(df: DataFrame) -> DataFrame:
    """The batch written to the shared folder and read back."""
    return materialize(df.sparkSession, df, "staff_batch")


def _stored_ids(existing: DataFrame, people: DataFrame) -> DataFrame:
    """Stored staff IDs of the given ``ms_graph_id`` only."""
    return existing.select("ms_graph_id", "staff_id").join(people, "ms_graph_id", "left_semi")


def staff_golden_record(bronze: DataFrame, as_of: datetime, existing: DataFrame | None = None,
                        stage: Callable[[DataFrame], DataFrame] | None = None,
                        use_watermark: bool = True) -> DataFrame:
    """The staff table after a load: see :func:`staff_batch`."""
    return merge_staff(existing, staff_batch(bronze, as_of, existing, stage, use_watermark))


def merge_staff(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Batch rows replace stored rows of the same person, whose staff ID and first load time stay."""
    return merge_upsert(existing, batch, ["ms_graph_id"], preserve=["staff_id", "_loaded_at"])


def staff_batch(bronze: DataFrame, as_of: datetime, existing: DataFrame | None = None,
                stage: Callable[[DataFrame], DataFrame] | None = None, use_watermark: bool = True) -> DataFrame:
    """One golden staff row per internal person; incremental when ``existing`` is given.

    Incremental runs read only rows extracted after the stored high-water
    mark, resolve managers against the batch first and then the stored
    table, and merge on ``ms_graph_id`` keeping stored ``staff_id`` and
    ``_loaded_at``.  Nothing is deleted.

    ``stage`` writes a batch and reads it back (see :func:`written_batch`)
    before it is joined, so its work runs once and Spark knows its size: the
    keys of a small batch are then broadcast and the stored table is only
    streamed, never shuffled.  ``use_watermark=False`` skips the mark.
    """
    stage = stage or (lambda df: df)
    if existing is not None and use_watermark:
        mark = high_water_mark(existing, "_source_updated_at")
        bronze = after_watermark(bronze, "_airbyte_extracted_at", mark)
    batch = clean_staff_fields(internal_users(bronze))
    minted = name_uuid("staff", F.col("ms_graph_id"))
    if existing is not None:
        batch = stage(batch)
        known = _stored_ids(existing, batch.select("ms_graph_id")).withColumnRenamed("staff_id", "_stored_id")
        batch = batch.join(known, "ms_graph_id", "left").withColumn(
            "staff_id", F.coalesce("_stored_id", minted)).drop("_stored_id")
    else:
        batch = batch.withColumn("staff_id", minted)
    batch = stage(batch)
    # Most people share few managers and many have none: NULL manager keys
    # are spread over the shuffle, a very common manager is left to
    # adaptive skew-join splitting.
    resolved = lookup(batch, F.col("_manager_graph_id"), batch, "ms_graph_id", {"staff_id": "_m_batch"},
                      spread_by=F.col("ms_graph_id"))
    if existing is not None:
        managers = _stored_ids(existing, batch.select(F.col("_manager_graph_id").alias("ms_graph_id")))
        resolved = lookup(resolved, F.col("_manager_graph_id"), managers, "ms_graph_id", {"staff_id": "_m_stored"},
                          spread_by=F.col("ms_graph_id"))
        manager = F.coalesce("_m_batch", "_m_stored")
    else:
        manager = F.col("_m_batch")
    ts = utc_timestamp(as_of)
    out = resolved.select(
        "staff_id", "ms_graph_id", "erp_employee_id", "email", "first_name", "last_name",
        "display_name", "job_title", "department", manager.alias("manager_staff_id"), "phone",
        "is_active", "_source_updated_at", ts.alias("_loaded_at"), ts.alias("_updated_at"),
    )
    return out if existing is None else stage(out)


def staff_xref(staff: DataFrame, as_of: datetime, existing: DataFrame | None = None) -> DataFrame:
    """Directory cross-reference: one row per staff row, insert-only on the hashed key."""
    ts = utc_timestamp(as_of)
    key = surrogate_key(SYSTEM_DIRECTORY, F.col("ms_graph_id"))
    rows = staff.select(
        key.alias("surrogate_key"),
        name_uuid("xref", key).alias("id"),
        "staff_id",
        F.lit(SYSTEM_DIRECTORY).alias("source_system"),
        F.substring("ms_graph_id", 1, 500).alias("source_user_id"),
        ts.alias("_loaded_at"),
        ts.alias("_updated_at"),
    )
    return insert_missing(existing, rows, ["surrogate_key"])


def dim_staff(staff: DataFrame) -> DataFrame:
    """Staff plus full name and the manager's display name and email."""
    joined = lookup(staff, F.col("manager_staff_id"), staff, "staff_id",
                    {"display_name": "manager_display_name", "email": "manager_email"},
                    spread_by=F.col("ms_graph_id"))
    return joined.select(
        "staff_id", "ms_graph_id", "erp_employee_id", "email", "first_name", "last_name", "display_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "job_title", "department", "manager_staff_id", "manager_display_name", "manager_email",
        "phone", "is_active", "_loaded_at", "_updated_at",
    )


def service_accounts(staff: DataFrame) -> DataFrame:
    """Staff rows with neither first nor last name (service or shared accounts)."""
    return staff.where(F.col("first_name").isNull() & F.col("last_name").isNull()).select(
        "ms_graph_id", "email", "display_name", "is_active")


def staff_listing(staff: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` staff rows by email (byte order)."""
    return staff.orderBy(F.col("email").asc(), F.col("ms_graph_id").asc()).limit(n).select(
        "ms_graph_id", "email", "display_name", "department", "is_active")


def staff_email_duplicates(staff: DataFrame) -> DataFrame:
    """Emails held by more than one staff row, with the sorted directory IDs.

    Counts are aggregated first (map-side partial aggregation); only the
    duplicated emails go on to gather their IDs.
    """
    counts = staff.where(F.col("email").isNotNull()).groupBy("email").agg(F.count("*").alias("records"))
    dups = counts.where(F.col("records") > 1)
    ids = staff.join(dups.select("email"), "email", "left_semi").groupBy("email").agg(
        F.sort_array(F.collect_list("ms_graph_id")).alias("ms_graph_ids"))
    return dups.join(ids, "email").select("email", "records", "ms_graph_ids")


def staff_manager_orphans(staff: DataFrame) -> DataFrame:
    """Staff rows whose manager staff ID matches no staff row."""
    ids = staff.select(F.col("staff_id").alias("manager_staff_id"))
    return staff.where(F.col("manager_staff_id").isNotNull()).join(
        ids, "manager_staff_id", "left_anti").select("ms_graph_id", "manager_staff_id")


# ---------------------------------------------------------------- jobs

def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return bronze_users(read_raw(spark, data_dir, "dir_users_raw"))


def bronze_directory_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze view of raw directory users under snake_case names."""
    use_utc(spark)
    return bronze_users(read_raw(spark, data_dir, "dir_users_raw"), BRONZE_USER_COLUMNS)


def staff_full_load(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The staff golden record as a full load (no stored state)."""
    return staff_golden_record(_bronze(spark, data_dir), as_of, stage=written_batch)


def staff_golden_record_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Full load of the staff record; writes the table and runs its key checks."""
    staff = materialize(spark, staff_full_load(spark, data_dir, as_of), "silver_staff")
    for column in ("staff_id", "ms_graph_id", "email"):
        require_empty(not_null(staff, column), f"staff.{column} not null")
        require_empty(unique(staff, column), f"staff.{column} unique")
    return staff


def staff_incremental(spark: SparkSession, data_dir: str, cutover: datetime = INCREMENTAL_CUTOVER,
                      as_of: datetime = AS_OF) -> DataFrame:
    """Stored state from rows extracted before ``cutover``, then one incremental merge."""
    bronze = _bronze(spark, data_dir)
    table = KeyedTable(spark, run_folder(spark, "silver_staff"), ["ms_graph_id"])
    early = bronze.where(F.col("_airbyte_extracted_at") < utc_timestamp(cutover))
    stored = table.merge(written_batch(staff_batch(early, cutover, stage=written_batch)))
    return table.merge(staff_batch(bronze, as_of, existing=stored, stage=written_batch), merge_staff)


def staff_golden_record_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental staff load over a stored state; writes the duplicate-email report."""
    merged = staff_incremental(spark, data_dir)
    materialize(spark, staff_email_duplicates(merged), "staff_email_duplicates")
    return merged


def staff_email_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails held by more than one staff row after an incremental merge."""
    return staff_email_duplicates(staff_incremental(spark, data_dir))


def staff_manager_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows whose manager staff ID points to no staff row."""
    return staff_manager_orphans(staff_incremental(spark, data_dir))


def staff_source_xref_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, target: str | None = None) -> DataFrame:
    """Directory cross-reference of the staff record.

    Unseen keys join the stored table at ``target`` (a new one by default),
    whose key is then tested.
    """
    rows = staff_xref(staff_full_load(spark, data_dir, as_of), as_of)
    xref = append_rows(spark, target or run_folder(spark, "silver_staff_source_xref"), rows, new_by=["surrogate_key"])
    require_empty(not_null(xref, "surrogate_key"), "staff cross-reference: key not null")
    require_empty(unique(xref, "surrogate_key"), "staff cross-reference: key unique")
    return xref


def dim_staff_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Staff dimension: each staff record with full name and the manager's name and email."""
    return publish(spark, dim_staff(staff_full_load(spark, data_dir, as_of)), "gold_dim_staff")


def service_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff records with neither first nor last name (service or shared accounts)."""
    return service_accounts(staff_full_load(spark, data_dir))


def staff_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten staff records by email."""
    return staff_listing(staff_full_load(spark, data_dir))
