"""Stored captures to one usable page per URL.

Choosing a capture per URL is an aggregate over light columns (no HTML): a partial
aggregate per map task folds the many captures of a hot URL before the shuffle.
The HTML of the chosen captures is then attached by a join on ``page_id``, which
is unique and so spreads evenly; blocked and failed captures never enter that
shuffle. The light columns of all captures decide on a URL, whatever kinds are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.session import materialize
from harvestry.sources.tables import DIMENSION_ROW_LIMIT

# Challenge-page markers per site host, lower case.
CHALLENGE_MARKERS = {
    "finder.example": ("suspicious traffic detected", "hold on while we check your browser"),
    "market.example": ("please confirm you are a person",),
}
CHALLENGE_WINDOW = 3000
CLOSURE_BANNER = "this business has permanently closed"
MAX_ATTEMPT = 3


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:]+)", 1))


def blocked(url: Column, html: Column) -> Column:
    """The first 3,000 characters, lower-cased, hold a challenge marker of the URL's site."""
    head = F.lower(F.substring(html, 1, CHALLENGE_WINDOW))
    host = url_host(url)
    expr = F.lit(False)
    for site, markers in CHALLENGE_MARKERS.items():
        on_site = (host == site) | host.endswith("." + site)
        hit = F.lit(False)
        for m in markers:
            hit = hit | head.contains(m)
        expr = F.when(on_site, hit).otherwise(expr)
    return F.coalesce(html.isNotNull() & expr, F.lit(False))


def usable(captures: DataFrame) -> Column:
    return (
        F.col("attempt").between(1, MAX_ATTEMPT)
        & F.col("html").isNotNull()
        & ~blocked(F.col("url"), F.col("html"))
    )


def flag_blocked(captures: DataFrame) -> DataFrame:
    return captures.select("page_id", "url", blocked(F.col("url"), F.col("html")).alias("blocked"))


def choose_captures(captures: DataFrame) -> DataFrame:
    """Per URL: the chosen usable capture key (or NULL) and the URL's kind and category."""
    light = captures.select(
        "url", "kind", "category", "page_id", "attempt", "fetched_at", usable(captures).alias("usable")
    )
    return light.groupBy("url").agg(
        F.min(F.when(F.col("usable"), F.struct("fetched_at", "attempt", "page_id"))).alias("best"),
        F.min(F.struct("page_id", "kind", "category")).alias("first"),
    ).select(
        "url",
        F.col("first.kind").alias("kind"),
        F.col("first.category").alias("category"),
        F.col("best.page_id").alias("page_id"),
        F.col("best.attempt").alias("attempt"),
        F.col("best.fetched_at").alias("fetched_at"),
        F.col("best").isNotNull().alias("usable"),
    )


def parse_partitions(spark) -> int:
    """Partitions for page tables that feed HTML parsing: at least one per core."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def scan_pages(captures: DataFrame, kinds: tuple | None = None, usable_only: bool = False,
               urls: DataFrame | None = None, choice: DataFrame | None = None) -> DataFrame:
    """One row per URL with the earliest usable capture's html (NULL when none is usable).

    A URL's kind is that of its first capture. ``kinds``, ``usable_only`` and ``urls`` (a frame
    with a ``url`` column) narrow the chosen captures before their html is attached. ``choice`` is the
    kept result of ``choose_captures`` in a job that scans the same captures several times.
    """
    chosen = choose_captures(captures) if choice is None else choice
    if kinds is not None:
        chosen = chosen.filter(F.col("kind").isin(*kinds))
    if urls is not None:
        chosen = chosen.join(urls.select("url").distinct(), "url", "left_semi")
    if usable_only:
        chosen = chosen.filter("usable")
    # The ids of the chosen captures are kept, and where they are few, only their html is read and shuffled.
    chosen = materialize(chosen)
    ids = chosen.filter("usable").select(F.col("page_id").alias("_pid"))
    if ids.count() <= DIMENSION_ROW_LIMIT:
        html = captures.select(F.col("page_id").alias("_pid"), "html").join(F.broadcast(ids), "_pid", "left_semi")
    else:
        html = captures.filter(usable(captures)).select(F.col("page_id").alias("_pid"), "html")
    # Both sides are hash-partitioned on the capture id with an explicit count: the join
    # needs exactly this shuffle anyway, and the count keeps adaptive execution from
    # merging the partitions by bytes, so the HTML parsing that follows runs on every core.
    # The HTML side has no size bound, so it is never broadcast: the hint asks for a
    # sort-merge join, which spills instead of holding pages in memory.
    parts = parse_partitions(captures.sparkSession)
    with_html = chosen.repartition(parts, "page_id").join(
        html.repartition(parts, "_pid").hint("merge"), F.col("page_id") == F.col("_pid"), "left").drop("_pid")
    return with_html.select("url", "kind", "category", "page_id", "attempt", "fetched_at", "html", "usable")
