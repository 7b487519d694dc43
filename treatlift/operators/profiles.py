"""Applying a profile change feed to a user snapshot.

Changes are applied per user in (updated_at, update_id) order: a delete
removes the user, an upsert creates it when absent and sets each non-null
field. The result of applying a whole feed depends only on

* the last delete of each user, and
* for each field, the last non-null value among the upserts after it,

so it is computed with aggregates (``max`` and ``max_by`` over the ordering
key) rather than by replaying changes one by one. Those aggregates are
partial and insensitive to duplicate rows, so exact re-deliveries of a
change need no separate de-duplication and a user with a huge share of the
feed is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treatlift.functions.text import clean_lower, clean_upper

USER_COLUMNS = ("user_id", "created_at", "segment", "home_country", "email_opt_out", "is_test", "updated_at")
PROFILE_FIELDS = ("segment", "home_country", "email_opt_out")


def normalise_users(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        "created_at",
        clean_lower("segment").alias("segment"),
        clean_upper("home_country").alias("home_country"),
        "email_opt_out",
        "is_test",
        "updated_at",
    )


def normalise_changes(changes: DataFrame) -> DataFrame:
    return changes.select(
        "update_id",
        "user_id",
        clean_lower("op").alias("op"),
        clean_lower("segment").alias("segment"),
        clean_upper("home_country").alias("home_country"),
        "email_opt_out",
        "updated_at",
    )


def change_summary(changes: DataFrame) -> DataFrame:
    """Per user touched by the feed: last delete, first and last upsert after
    it, and each field's last non-null value after it."""
    ch = normalise_changes(changes).withColumn("_ord", F.struct("updated_at", "update_id"))
    deletes = ch.filter(F.col("op") == "delete").groupBy("user_id").agg(F.max("_ord").alias("last_delete"))
    after = (
        ch.filter(F.col("op") == "upsert")
        .join(deletes, "user_id", "left")
        .filter(F.col("last_delete").isNull() | (F.col("_ord") > F.col("last_delete")))
    )
    fields = [
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("_ord"))).alias(f"new_{f}") for f in PROFILE_FIELDS
    ]
    upserts = after.groupBy("user_id").agg(
        F.min("_ord").alias("first_upsert"), F.max("_ord").alias("last_upsert"), *fields
    )
    return deletes.join(upserts, "user_id", "full")


def apply_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The user table after applying ``changes`` to ``users`` (text
    normalised); users deleted last are absent."""
    base = normalise_users(users)
    summary = change_summary(changes)
    j = base.alias("b").join(summary.alias("s"), "user_id", "full")
    touched = F.col("s.last_delete").isNotNull() | F.col("s.last_upsert").isNotNull()
    deleted = F.col("s.last_delete").isNotNull()
    has_upsert = F.col("s.last_upsert").isNotNull()
    # Kept from the snapshot only when no delete applies and a snapshot row exists.
    from_base = ~deleted & F.col("b.created_at").isNotNull()
    created_at = F.when(~touched, F.col("b.created_at")).when(from_base, F.col("b.created_at")).otherwise(
        F.col("s.first_upsert.updated_at")
    )
    is_test = F.when(~touched, F.col("b.is_test")).when(from_base, F.col("b.is_test")).otherwise(F.lit(False))
    cols = [F.col("user_id"), created_at.alias("created_at")]
    for f in PROFILE_FIELDS:
        kept = F.when(from_base, F.col(f"b.{f}"))
        cols.append(F.when(~touched, F.col(f"b.{f}")).otherwise(F.coalesce(F.col(f"s.new_{f}"), kept)).alias(f))
    cols.append(is_test.alias("is_test"))
    cols.append(
        F.when(has_upsert, F.col("s.last_upsert.updated_at")).otherwise(F.col("b.updated_at")).alias("updated_at")
    )
    present = ~touched | has_upsert
    # A user touched only by upserts but missing from the snapshot is created.
    return j.filter(present).select(*cols).select(*USER_COLUMNS)
