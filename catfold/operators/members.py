"""Member directory, handle lookup and the join of predictions to members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catfold.functions.text import normalize_handle


def member_directory(members: DataFrame, seller_stats: DataFrame) -> DataFrame:
    """Distinct (user_id, member_uid, add1) for members with a non-empty handle, with the
    seller-statistics member id (NULL when the user has no seller row)."""
    m = members.where(F.col("add1").isNotNull() & (F.col("add1") != "")).select("user_id", "add1")
    s = seller_stats.select("user_id", "member_uid").distinct()
    return m.join(s, "user_id", "left").select("user_id", "member_uid", "add1").distinct()


def normalized_handles(members: DataFrame) -> DataFrame:
    return members.select("uid", "add1", normalize_handle("add1").alias("handle"))


def member_by_handle(members: DataFrame) -> DataFrame:
    """One member per raw handle: the smallest uid and its connection flag (NULL kept)."""
    return (members.where(F.col("add1").isNotNull())
            .groupBy("add1")
            .agg(F.min(F.struct("uid", "add1_connected")).alias("_m"))
            .select(F.col("add1").alias("_handle"), F.col("_m.uid").alias("_uid"),
                    F.col("_m.add1_connected").alias("_conn")))


def lookup_members(accounts: DataFrame, members: DataFrame, handle_col: str = "acnt_nm") -> DataFrame:
    """Add member_uid and is_connected: the member whose raw add1 equals the handle exactly,
    else 0 and 'n'. The lookup side has one row per handle, so accounts never fan out."""
    lk = member_by_handle(members)
    joined = accounts.join(lk, accounts[handle_col] == lk["_handle"], "left")
    hit = F.col("_handle").isNotNull()
    return joined.select(
        *[accounts[c] for c in accounts.columns],
        F.when(hit, F.col("_uid")).otherwise(F.lit(0).cast("bigint")).alias("member_uid"),
        F.when(hit, F.col("_conn")).otherwise(F.lit("n")).alias("is_connected"),
    )


def attach_directory(predictions: DataFrame, directory: DataFrame) -> DataFrame:
    """Left join predictions to directory rows on acnt_nm = normalised add1; may fan out."""
    d = directory.select(normalize_handle("add1").alias("_handle"), "user_id", "member_uid")
    return (predictions.join(d, predictions["acnt_nm"] == d["_handle"], "left")
            .drop("_handle"))
