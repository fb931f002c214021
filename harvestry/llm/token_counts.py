"""Exact token counts for every context limit, from one histogram of encoded lengths.

The histogram has one row per distinct length, however many documents there are. Sums from the longest length
down answer, for each limit, how many documents exceed it, how many tokens they have and what remains when
every document is cut to the limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.tokens import encoded
from harvestry.session import materialize

BLOCK = 1024


def _lengths(doc_ids, ids, bounds):
    return {"doc_id": doc_ids, "length": pa.array(np.diff(bounds), pa.int64())}


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``length, docs``: documents by number of tokens, without any end token. A null text has length 0."""
    return encoded(docs, tokenizer, _lengths, "doc_id long, length long").groupBy("length").agg(F.count("*").alias("docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as a context limit:

    ``docs`` of exactly that length, ``docs_longer``, ``tokens_longer`` (their tokens), ``truncated_tokens``
    (what all documents keep when cut to the limit), ``total_tokens`` and ``share_within`` (the share of
    documents that fit, so a quantile is the first length whose share reaches it).

    Sums are taken within blocks of lengths and then over the blocks, so no task orders the whole histogram.
    """
    rows = materialize(histogram).withColumn("block", F.floor(F.col("length") / BLOCK)).withColumn("tokens", F.col("length") * F.col("docs"))
    blocks = rows.groupBy("block").agg(F.sum("docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    later = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(1))
    blocks = blocks.select(
        "block", F.coalesce(F.sum("block_docs").over(later), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("block_tokens").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("block_docs").over(everyone).alias("total_docs"), F.sum("block_tokens").over(everyone).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.join(blocks, "block")
            .withColumn("docs_longer", F.col("docs_after") + F.coalesce(F.sum("docs").over(longer), F.lit(0)))
            .withColumn("tokens_longer", F.col("tokens_after") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))))
    return sums.select(
        "length", "docs", "docs_longer", "tokens_longer",
        (F.col("total_tokens") - F.col("tokens_longer") + F.col("length") * F.col("docs_longer")).alias("truncated_tokens"),
        "total_tokens", (1 - F.col("docs_longer") / F.col("total_docs")).alias("share_within"))
