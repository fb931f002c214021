"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and returns them with the same columns; the last
returns the sequences. Results between stages are written, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestry.llm import line_dedup, mixing, packing, quality, similar_documents
from harvestry.llm.frames import read, set_aside
from harvestry.llm.tokens import tokenizer_path
from harvestry.session import materialize


def keep_fluent(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that do not read like trusted text of their language."""
    docs, columns = set_aside(docs, "doc_id", "lang", "text")
    return quality.fluency(docs, read(spark, folder, "labels")).where("fluent").select(columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that an earlier document holds. A document may end up empty; it stays."""
    docs, columns = set_aside(docs, "doc_id", "text", "n_chars")
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document of smallest id from each group of near duplicates, once if its row is repeated.

    Documents without ``doc_id`` are compared by their whole text only: one stays of each text that no other has.
    """
    docs, columns = set_aside(docs, "doc_id", "text")
    first = similar_documents.similar_groups(docs).where("component_id = doc_id").select("doc_id").distinct()
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    kept = docs.join(first, "doc_id", "left_semi").withColumn("place", place).where("place = 1").drop("place")
    nameless = docs.where("doc_id is null")
    if not nameless.isEmpty():
        digest = F.sha2(F.coalesce("text", F.lit("")), 256)
        named = docs.where("doc_id is not null").select(digest.alias("digest"))
        kept = kept.unionByName(nameless.withColumn("digest", digest).dropDuplicates(["digest"]).join(named, "digest", "left_anti").drop("digest"))
    return kept.select(columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their weights."""
    docs, columns = set_aside(docs, "doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and places their pieces, with their ids, in sequences of one window."""
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text"), tokenizer_path()))


STAGES = [
    ("quality classifier", keep_fluent),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
