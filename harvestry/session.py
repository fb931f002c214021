"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Intermediate tables written by materialize() are removed once no frame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the engine's recommended settings (used by tests and tools)."""
    builder = SparkSession.builder.master(master).appName("harvestry")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from the SparkContext or from ``spark.checkpoint.dir``. Only a local-mode
    session without either setting gets a fresh private folder, since there every
    task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="harvestry-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for intermediate tables."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/harvestry-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def arrow_rows(spark: SparkSession, most: int) -> Iterator[None]:
    """Jobs run inside hand Python at most ``most`` rows at a time, as a batch of whole texts takes much memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= most:
        spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df):
    """Writes ``df`` as Parquet under the shared checkpoint folder and returns it read back.

    Used at stage boundaries of long jobs: it cuts the lineage (a lost executor
    recomputes from the written files, not from the raw captures), keeps the
    logical plan small, and, unlike an RDD checkpoint, the read-back table keeps
    column pruning and file statistics, so a step that needs two columns of a page
    table does not read its HTML. Every call writes a new folder of intermediate
    data; it can be removed together with the checkpoint folder once the job is done.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def reuse(df):
    """Keeps ``df`` for reuse by later steps of the same job.

    The rows are written to the shared checkpoint folder (``materialize``) rather
    than cached: a cached frame pins its whole query plan in the session until it
    is unpersisted, and a lost executor would recompute the HTML parsing behind it,
    while the written copy is read back as is.
    """
    return materialize(df)
