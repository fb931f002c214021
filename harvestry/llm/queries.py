"""Jobs over the tables of one folder, each with the settings meant for production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm import context_mixing, language, line_dedup, mixing, neighbours, packing, repeated_passages, similar_documents, token_counts
from harvestry.llm.frames import read
from harvestry.llm.tokens import tokenizer_path


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one holds, told by counts and the digest of the kept text."""
    kept = line_dedup.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the corpus under every context limit."""
    return token_counts.context_limits(token_counts.length_histogram(read(spark, folder, "documents"), tokenizer_path()))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents.similar_groups(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all texts; one document in seven is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return context_mixing.score_texts(read(spark, folder, "documents"), held_out)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Spans to remove because an earlier document has the same passage."""
    return repeated_passages.repeated_passages(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document stands in the training sequences."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), tokenizer_path())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document to meet the weights of the sources."""
    mix = mixing.mix_sources(read(spark, folder, "documents"), mixing.word_count(F.col("text")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text; one document in five is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identified(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
