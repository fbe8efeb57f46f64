"""CRM: contacts, owner cross-reference and deals carrying staff IDs.

Deals keep only the owner's staff ID (no personal fields); names, emails
and departments come back from the staff dimension in the gold table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import AS_OF, SYSTEM_CRM
from silverline.functions import json_text_members, ntz_from_iso, surrogate_key
from silverline.functions.times import ntz_timestamp, utc_timestamp
from silverline.operators.dedupe import latest_per_key
from silverline.operators.incremental import after_watermark, high_water_mark, replace_by_key
from silverline.operators.joins import lookup
from silverline.session import run_folder, use_utc
from silverline.sources.raw import read_raw
from silverline.sources.store import append_rows, update_versioned

CONTACT_FIELDS = ["Id", "Email", "FirstName", "LastName", "CreatedDate", "LastModifiedDate"]
CONTACT_COLUMNS = ["contact_id", "email", "first_name", "last_name", "created_at", "updated_at", "_dbt_loaded_at"]
XREF_COLUMNS = ["surrogate_key", "staff_id", "ms_graph_id", "source_system", "source_user_id"]
SILVER_DEAL_COLUMNS = [
    "deal_id", "deal_name", "amount", "stage", "close_date", "hubspot_owner_id", "owner_staff_id",
    "owner_mapped", "_source_updated_at", "_loaded_at",
]
GOLD_DEAL_COLUMNS = [
    "deal_id", "deal_name", "amount", "stage", "close_date", "deal_owner_name", "deal_owner_email",
    "deal_owner_department", "deal_owner_is_active",
]

# A plain decimal amount: optional sign, digits, at most two decimals.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
PERSON_FIELDS = ("first_name", "last_name", "email", "phone", "department", "job_title", "title")


def silver_contacts(raw: DataFrame, as_of: datetime, existing: DataFrame | None = None) -> DataFrame:
    """Latest typed row per contact from raw JSON envelopes, with its extraction time.

    Text is kept exactly as given; times drop their offset.  With
    ``existing``, only raw rows extracted after the newest stored one are
    read, and they replace stored rows by key.
    """
    if existing is not None:
        raw = after_watermark(raw, "_airbyte_extracted_at", high_water_mark(existing, "_source_updated_at"))
    parsed = raw.select(json_text_members("_airbyte_data", CONTACT_FIELDS), "_airbyte_extracted_at",
                        "_airbyte_raw_id")
    latest = latest_per_key(parsed, ["Id"], [F.col("_airbyte_extracted_at").desc_nulls_last(),
                                             F.col("_airbyte_raw_id").desc_nulls_last()])
    batch = latest.where(F.col("Id").isNotNull()).select(
        F.col("Id").alias("contact_id"),
        F.col("Email").alias("email"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        ntz_from_iso(F.col("CreatedDate")).alias("created_at"),
        ntz_from_iso(F.col("LastModifiedDate")).alias("updated_at"),
        ntz_timestamp(as_of).alias("_dbt_loaded_at"),
        F.col("_airbyte_extracted_at").alias("_source_updated_at"),
    )
    return replace_by_key(existing, batch, ["contact_id"])


def match_by_email(people: DataFrame, email_col: str, id_col: str, staff: DataFrame, system: str) -> DataFrame:
    """Cross-reference rows for people whose normalized email equals a staff email.

    Unmatched people drop out.  ``people`` must be one row per ID.
    """
    p = people.select(F.col(id_col).alias("_native"), F.lower(F.trim(F.col(email_col))).alias("_email"))
    s = staff.select("staff_id", "ms_graph_id", F.col("email").alias("_email"))
    native = F.col("_native").cast("string")
    return p.join(s, "_email", "inner").select(
        surrogate_key(system, native).alias("surrogate_key"), "staff_id", "ms_graph_id",
        F.lit(system).alias("source_system"), native.alias("source_user_id"),
    )


def crm_owner_xref(owners: DataFrame, staff: DataFrame) -> DataFrame:
    """CRM owners mapped to staff by normalized email; archived owners included."""
    return match_by_email(owners, "email", "hubspot_owner_id", staff, SYSTEM_CRM)


def parse_amount(c):
    t = F.trim(c)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast("decimal(18,2)"))


def silver_deals(deals: DataFrame, owner_xref: DataFrame, as_of: datetime) -> DataFrame:
    """Latest state per deal with the owner's staff ID and no personal fields."""
    order = [F.col("_airbyte_extracted_at").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ("stage", "close_date", "amount", "deal_name", "hubspot_owner_id")]
    latest = latest_per_key(deals, ["deal_id"], order)
    typed = latest.select(
        "deal_id", "deal_name", parse_amount(F.col("amount")).alias("amount"), "stage",
        ntz_from_iso(F.col("close_date")).alias("close_date"), "hubspot_owner_id",
        F.col("_airbyte_extracted_at").alias("_source_updated_at"),
    )
    from silverline.plans.people import resolve_identity

    # one owner can hold a large share of all deals; the owner mapping is small, so salt it
    with_owner = resolve_identity(drop_person_fields(typed), owner_xref, SYSTEM_CRM, "hubspot_owner_id",
                                  "owner_staff_id", row_id="deal_id", salt=8)
    return with_owner.select(
        "deal_id", "deal_name", "amount", "stage", "close_date", "hubspot_owner_id", "owner_staff_id",
        F.col("owner_staff_id").isNotNull().alias("owner_mapped"), "_source_updated_at",
        utc_timestamp(as_of).alias("_loaded_at"),
    )


def unparseable_amounts(deals: DataFrame) -> DataFrame:
    """Raw deal rows whose non-blank amount is not a plain decimal (e.g. ``1,234``)."""
    return deals.where(F.trim("amount").isNotNull() & (F.trim("amount") != "") & parse_amount(F.col("amount")).isNull())


def drop_person_fields(df: DataFrame) -> DataFrame:
    """Remove personal columns from a silver entity (names, email, phone, department, title)."""
    return df.drop(*[c for c in df.columns if c in PERSON_FIELDS])


def gold_deals(deals: DataFrame, dim: DataFrame) -> DataFrame:
    """Deals with the owner's name, email, department and active flag."""
    attrs = {"display_name": "deal_owner_name", "email": "deal_owner_email",
             "department": "deal_owner_department", "is_active": "deal_owner_is_active"}
    return lookup(deals, F.col("owner_staff_id"), dim, "staff_id", attrs,
                  spread_by=F.col("deal_id"), salt=8).select(*GOLD_DEAL_COLUMNS)


def unmapped_deal_owners(deals: DataFrame) -> DataFrame:
    """Owner IDs on deals that resolved to no staff record, with deal counts."""
    return (deals.where(F.col("hubspot_owner_id").isNotNull() & F.col("owner_staff_id").isNull())
            .groupBy("hubspot_owner_id").agg(F.count("*").alias("deals")))


# ---------------------------------------------------------------- jobs

def silver_contacts_job(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, target: str | None = None) -> DataFrame:
    """Latest typed row per CRM contact, replaced by key in the stored table at ``target`` (a new one by default)."""
    use_utc(spark)
    raw = read_raw(spark, data_dir, "crm_contacts_raw")
    stored = update_versioned(spark, target or run_folder(spark, "silver_contacts"),
                              lambda existing: silver_contacts(raw, as_of, existing))
    return stored.select(*CONTACT_COLUMNS)


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    from silverline.plans.staff import staff_full_load
    return staff_full_load(spark, data_dir)


def crm_owner_xref_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """CRM owners mapped to staff by normalized email; unseen owners join the table at ``target`` (a new one by default)."""
    use_utc(spark)
    xref = crm_owner_xref(read_raw(spark, data_dir, "crm_owners"), _staff(spark, data_dir))
    return append_rows(spark, target or run_folder(spark, "silver_crm_owner_xref"), xref, new_by=["surrogate_key"])


def silver_deals_full(spark: SparkSession, data_dir: str, staff: DataFrame | None = None,
                      as_of: datetime = AS_OF) -> DataFrame:
    use_utc(spark)
    staff = staff if staff is not None else _staff(spark, data_dir)
    xref = crm_owner_xref(read_raw(spark, data_dir, "crm_owners"), staff)
    return silver_deals(read_raw(spark, data_dir, "crm_deals_raw"), xref, as_of)


def silver_deals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver deals; also writes a report of raw rows whose amount is not a plain number."""
    from silverline.plans.common import materialize

    materialize(spark, unparseable_amounts(read_raw(spark, data_dir, "crm_deals_raw")), "deal_amount_rejects")
    return materialize(spark, silver_deals_full(spark, data_dir), "silver_deals")


def gold_deals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals with the owner's name, email, department and active flag from the staff dimension."""
    from silverline.plans.staff import dim_staff
    from silverline.plans.common import materialize
    staff = _staff(spark, data_dir)
    return materialize(spark, gold_deals(silver_deals_full(spark, data_dir, staff), dim_staff(staff)), "gold_deals")


def unmapped_deal_owners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM owner IDs on deals that resolve to no staff record, with deal counts."""
    return unmapped_deal_owners(silver_deals_full(spark, data_dir))


def sync_deals_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sync of deals: a stored bronze table, then the rows past its cursor."""
    from silverline.config import DEALS_SYNC_START, INCREMENTAL_CUTOVER
    from silverline.sources.landing import sync

    use_utc(spark)
    source = read_raw(spark, data_dir, "crm_deals_raw")
    path = run_folder(spark, "bronze_deals")
    first = source.where(F.col("_airbyte_extracted_at") < utc_timestamp(INCREMENTAL_CUTOVER))
    sync(spark, first, path, "_airbyte_extracted_at", DEALS_SYNC_START, mode="overwrite")
    return sync(spark, source, path, "_airbyte_extracted_at", DEALS_SYNC_START, mode="append")
