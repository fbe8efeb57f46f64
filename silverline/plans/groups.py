"""Directory groups from the raw groups table: latest state and nested errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import ntz_from_iso
from silverline.operators.dedupe import latest_per_key
from silverline.session import use_utc
from silverline.sources.raw import read_raw


def latest_groups(raw: DataFrame) -> DataFrame:
    """Newest raw row per group ID (latest extraction, tie by greater record ID)."""
    return latest_per_key(raw, ["id"], [F.col("_airbyte_extracted_at").desc_nulls_last(),
                                        F.col("_airbyte_raw_id").desc_nulls_last()])


def _size_or_null(c: str):
    return F.when(F.col(c).isNotNull(), F.size(c))


def latest_directory_groups(raw: DataFrame) -> DataFrame:
    """Latest state per group with type flags and the proxy address count."""
    g = latest_groups(raw)
    return g.select(
        F.col("id").alias("group_id"), F.col("displayName").alias("display_name"), "mail", "visibility",
        F.array_contains("groupTypes", "Unified").alias("is_unified"),
        F.array_contains("groupTypes", "DynamicMembership").alias("is_dynamic"),
        _size_or_null("proxyAddresses").alias("proxy_addresses"),
        F.col("securityEnabled").alias("security_enabled"), F.col("mailEnabled").alias("mail_enabled"),
        F.col("_airbyte_extracted_at").alias("_source_updated_at"),
    )


def group_provisioning_errors(raw: DataFrame) -> DataFrame:
    """One row per service provisioning error of each group's latest row."""
    g = latest_groups(raw).select("id", "displayName", F.explode("serviceProvisioningErrors").alias("e"))
    return g.select(
        F.col("id").alias("group_id"), F.col("displayName").alias("display_name"),
        F.col("e.`@odata.type`").alias("error_type"), F.col("e.serviceInstance").alias("service_instance"),
        F.col("e.errorDetail").alias("error_detail"), F.col("e.isResolved").alias("is_resolved"),
        ntz_from_iso(F.col("e.createdDateTime")).alias("error_created_at"),
    )


def latest_directory_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state per directory group with type flags and the proxy address count."""
    use_utc(spark)
    return latest_directory_groups(read_raw(spark, data_dir, "dir_groups_raw"))


def group_provisioning_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service provisioning errors of each directory group's latest row, one row per error."""
    use_utc(spark)
    return group_provisioning_errors(read_raw(spark, data_dir, "dir_groups_raw"))
