"""Builders for small hand-made raw tables (all values are made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import types as T

USER_FIELDS = ["_airbyte_raw_id", "id", "givenName", "surname", "displayName", "mail", "userPrincipalName",
               "jobTitle", "department", "employeeId", "mobilePhone", "businessPhones", "userType",
               "accountEnabled", "manager"]

USER_SCHEMA = T.StructType(
    [T.StructField("_airbyte_extracted_at", T.TimestampType())]
    + [T.StructField(f, T.StringType()) for f in USER_FIELDS]
)

TICKET_SCHEMA = T.StructType([
    T.StructField("_airbyte_ab_id", T.StringType()),
    T.StructField("_airbyte_emitted_at", T.TimestampNTZType()),
    T.StructField("_airbyte_data", T.StringType()),
])


def user(spark_rows: list, extracted: datetime, raw_id: str, uid: str | None, **fields) -> None:
    """Append one made-up directory user row (member with clean defaults unless overridden)."""
    n = uid.strip() if uid else "x"
    base = {
        "_airbyte_raw_id": raw_id, "id": uid, "givenName": f"Given{n}", "surname": f"Family{n}",
        "displayName": f"Person {n}", "mail": f"{n}@example.com", "userPrincipalName": f"{n}@example.com",
        "jobTitle": "Engineer", "department": "IT", "employeeId": f"E{n}", "mobilePhone": None,
        "businessPhones": None, "userType": "Member", "accountEnabled": "true", "manager": None,
    }
    base.update(fields)
    spark_rows.append(tuple([extracted] + [base[f] for f in USER_FIELDS]))


def users_df(spark, rows: list):
    return spark.createDataFrame(rows, USER_SCHEMA)


def ticket(rows: list, ab_id: str, emitted: datetime, **fields) -> None:
    """Append one made-up raw ticket version; ``fields`` become the JSON payload."""
    rows.append((ab_id, emitted, json.dumps(fields)))


def tickets_df(spark, rows: list):
    return spark.createDataFrame(rows, TICKET_SCHEMA)
