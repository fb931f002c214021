"""Small DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.bytetext import drop_powers
from harvestry.operators.extract import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_kept: dict[str, object] = {}


def keep(name: str, make: Callable) -> object:
    """What this process keeps under ``name`` from task to task; what it kept under another name is let go."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def let_go() -> None:
    """Drops whatever earlier tasks kept in this process."""
    _kept.clear()


def return_memory() -> None:
    """Gives freed memory back to the system, as Spark keeps Python workers for later tasks."""
    drop_powers()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def arrow_map(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the Python workers, which end each task with little memory."""
    ship_package(df.sparkSession)

    def run(batches):
        yield from function(batches)
        return_memory()

    return df.mapInArrow(run, schema)


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with numbered names for all columns but ``used``, and the columns that give them back.

    An operator that works on the renamed frame may name its own columns as it likes.
    """
    names = {name: name if name in used else f"aside {at}" for at, name in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{name}`").alias(new) for name, new in names.items()])
    return renamed, [F.col(f"`{new}`").alias(name) for name, new in names.items()]


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only, so that the number of characters never changes."""
    return F.translate(text, UPPER, LOWER)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``, each of as few groups as have ``rows`` rows together."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows > rows:
            keys = held[key].to_numpy()
            start = 0
            for end in (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist():
                if end - start >= rows:
                    yield held.slice(start, end - start)
                    start = end
            held = held.slice(start)
    if held is not None and held.num_rows:
        yield held


def map_groups(df: DataFrame, key: str, function: Callable, schema: str, rows: int = 1) -> DataFrame:
    """Applies ``function`` to tables of whole groups of ``key`` (a non-null number), of ``rows`` rows or more.

    Small groups share a call, which a function per group can't; a group must fit one task's memory.
    """
    dealt = df.repartition(shuffle_partitions(df.sparkSession), key).sortWithinPartitions(key)

    def run(batches):
        for table in whole_groups(batches, key, rows):
            yield from function(table)

    return arrow_map(dealt, run, schema)
