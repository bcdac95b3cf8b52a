"""Member jobs: directory entries, normalised handles and the handle lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catfold.operators import members as mem
from catfold.sources.tables import read_table


def member_directory(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (user_id, member_uid, add1) of members with a non-empty handle."""
    return mem.member_directory(read_table(spark, root, "members"),
                                read_table(spark, root, "seller_stats"))


def normalized_member_handles(spark: SparkSession, root: str) -> DataFrame:
    """Each member's handle with the profile URL prefix and every '/' removed."""
    return mem.normalized_handles(read_table(spark, root, "members"))


def member_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For each category-table account, the member whose raw handle equals its handle."""
    accounts = read_table(spark, root, "account_categories").select("acnt_id", "acnt_nm")
    return mem.lookup_members(accounts, read_table(spark, root, "members"))
