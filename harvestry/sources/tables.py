"""Table access with declared schemas.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder that the
caller passes in. Small reference tables (geography, rules, categories ...) are
broadcast only after their row count is checked against ``DIMENSION_ROW_LIMIT``;
larger ones fall back to ordinary shuffle joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.sources import pathutil

DIMENSION_ROW_LIMIT = 200_000
DIMENSIONS = {
    "geo_cities", "city_exceptions", "categories", "subcategories", "search_terms",
    "screen_rules", "run_metadata",
}
_dimension_sizes: dict[str, int] = {}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_optional(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a dataset that may not exist yet; a missing path gives no rows."""
    if not pathutil.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def checked_broadcast(df: DataFrame, key: str, limit: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its row count is within ``limit``.

    The count is taken once per ``key`` and plan (``semanticHash``) and remembered,
    so the same table read again is not counted again while a different folder or
    derivation is. A table over the limit is returned unhinted and joins by shuffle.
    """
    cache_key = f"{key}#{df.semanticHash()}"
    size = _dimension_sizes.get(cache_key)
    if size is None:
        size = df.count()
        _dimension_sizes[cache_key] = size
    return F.broadcast(df) if size <= limit else df


def dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A small reference table, broadcast when its size check passes."""
    df = read_table(spark, folder, name)
    return checked_broadcast(df, table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).captures``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        if name in DIMENSIONS:
            return dimension(self.spark, self.folder, name)
        return read_table(self.spark, self.folder, name)
