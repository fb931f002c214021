"""One identity per real business across categories, cities and the rejected log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions import text as tx
from harvestry.operators.components import components
from harvestry.session import reuse
from harvestry.sources.tables import Tables

REJECTED_BASE = 1 << 62  # numbers of rejected entries start here, after those of all directory rows


def phone_key(phone: str) -> Column:
    """The ten digits of a North American number however it is written; NULL for anything else."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(national) == 10, national)


def link_entries(directory: DataFrame, rejected: DataFrame) -> DataFrame:
    """``dataset, entry_id, business, entries, categories`` for every row of both tables.

    Entries with the same profile URL (without its query) or phone number are one business, and so are entries
    that a chain of such pairs connects. ``business`` names its first entry, directory rows before rejected ones.
    Entries with neither stay alone.
    """
    url = tx.cut_query(tx.strip_ws("profile_url"))
    keys = [F.when(~tx.is_missing(url), F.concat(F.lit("u"), url)), F.concat(F.lit("p"), phone_key("phone"))]
    found = F.array_compact(F.array(*keys)).alias("keys")
    entries = reuse(directory.select(F.lit("directory").alias("dataset"), F.col("row_ord").alias("entry_id"), F.col("row_ord").alias("node"), "category", found)
                    .unionByName(rejected.select(F.lit("rejected").alias("dataset"), F.col("reject_id").alias("entry_id"),
                                                 (F.col("reject_id") + F.lit(REJECTED_BASE)).alias("node"), F.col("rejected_from").alias("category"), found)))
    keyed = entries.select("node", F.explode("keys").alias("key"))
    # Each entry is tied to the first one with its key, so a key of many entries makes no pairs among them.
    first = keyed.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
    labels = components(keyed.join(first, "key").select(F.col("node").alias("a"), "b"))
    named = reuse(entries.drop("keys").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    sizes = (named.groupBy("label", "category").agg(F.count("*").alias("n"))
             .groupBy("label").agg(F.sum("n").alias("entries"), F.count("category").alias("categories")))
    business = F.when(F.col("label") < REJECTED_BASE, F.concat(F.lit("directory-"), F.col("label"))).otherwise(
        F.concat(F.lit("rejected-"), F.col("label") - F.lit(REJECTED_BASE)))
    return named.join(sizes, "label").select("dataset", "entry_id", business.alias("business"), "entries", "categories")


def link_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored and rejected entries are the same business."""
    t = Tables(spark, folder)
    return link_entries(t.prior_directory, t.prior_rejected)
