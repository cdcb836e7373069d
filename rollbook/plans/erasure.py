"""Erase users whose retention period has expired from every table that contains their personal data."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit, nullif, zeroifnull

from rollbook.functions.names import normalize_email
from rollbook.operators.keys import skew_aware_join
from rollbook.reports.accounts import PURGE, with_retention_decision
from rollbook.scratch import materialize
from rollbook.sources import files
from rollbook.sources.dataset import read_table, write_dataset

log = logging.getLogger(__name__)

RECEIPTS = "erasure_receipts"

# Table name -> (join key that identifies the user, receipt column for the erased row count).
PERSONAL_DATA_TABLES = {
    "user_updates": ("user_id", "update_rows"),
    "users_narrow": ("mailbox", "narrow_rows"),
    "users_transformed": ("mailbox", "transformed_rows"),
    "people_raw": ("mailbox", "delivered_rows"),
}


def drop_expired_users(
    tables: Mapping[str, DataFrame], as_of: datetime
) -> dict[str, DataFrame]:
    """Return ``users`` and the ``PERSONAL_DATA_TABLES`` with expired users removed, plus the ``RECEIPTS`` table.

    A row keyed by email is dropped if its normalized email belongs to an expired user and no retained user. A
    receipt contains the user's ``id``, ``expires_at`` and erased row count per table, but no name or email. If
    several expired users share a normalized email, its rows are attributed to the smallest id.
    """
    users = with_retention_decision(tables["users"], as_of).withColumn(
        "mailbox", _email_key()
    )
    is_expired = col("decision") == PURGE
    expired_users = materialize(
        users.where(is_expired).select("id", "expires_at"), "expired"
    )
    users_by_email = users.dropna(subset="mailbox").groupBy("mailbox")
    users_by_email = users_by_email.agg(
        F.min("id").alias("id"), every(is_expired).alias("all")
    )
    expired_keys = {
        "user_id": expired_users.select(col("id").alias("user_id"), "id"),
        "mailbox": materialize(
            users_by_email.where(col("all")).drop("all"), "mailboxes"
        ),
    }

    retained_tables = {
        "users": users.where(~is_expired).select(*tables["users"].columns)
    }
    receipts = expired_users
    for name, (key, count_col) in PERSONAL_DATA_TABLES.items():
        df = (
            tables[name].withColumn(key, _email_key())
            if key == "mailbox"
            else tables[name]
        )
        retained_tables[name] = skew_aware_join(
            df, expired_keys[key].select(key), [key], "left_anti"
        ).select(*tables[name].columns)
        erased_counts = (
            df.groupBy(key)
            .agg(count("*").alias(count_col))
            .join(expired_keys[key], key)
            .drop(key)
        )
        receipts = receipts.unionByName(erased_counts, allowMissingColumns=True)
    count_exprs = (
        zeroifnull(F.sum(count_col)).alias(count_col)
        for _, count_col in PERSONAL_DATA_TABLES.values()
    )
    return retained_tables | {
        RECEIPTS: receipts.groupBy("id").agg(
            F.max("expires_at").alias("expires_at"), *count_exprs
        )
    }


def erase_expired(
    spark: SparkSession, data_dir: str, target_dir: str, as_of: datetime
) -> DataFrame:
    """Write the output of :func:`drop_expired_users` to a new dataset at ``target_dir`` and return the receipts.

    The tables are published atomically and have no version history that could retain erased rows. Rollbook never
    deletes its input, so erasure is complete only once readers have migrated and ``data_dir`` is decommissioned.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("users", *PERSONAL_DATA_TABLES)
    }
    results = drop_expired_users(tables, as_of)
    write_dataset(spark, results, target_dir)
    log.info(
        "Wrote %s. %s still holds the erased people and must now be retired",
        target_dir,
        data_dir,
    )
    return spark.read.schema(results[RECEIPTS].schema).parquet(
        files.escape_glob(f"{target_dir}/{RECEIPTS}.parquet")
    )


def _email_key() -> Column:
    return nullif(normalize_email("email"), lit(""))
