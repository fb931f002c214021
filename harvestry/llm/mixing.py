"""Mixing of sources to target weights by entropy balancing.

Every document gets a rate of copies between 0 and ``max_copies``. Among all rates that meet the word targets
of their sources, the ones of largest entropy are ``max_copies * logistic(tilt * size)`` with one tilt per
source, and the tilts minimise a convex dual. Newton steps on that dual run as joins and aggregates over
``(source, size)`` counts, so an iteration never touches single documents. Rates are then rounded into whole
copies such that each source meets its target to within about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.llm.frames import BLANKS, set_aside
from harvestry.session import materialize

WEIGHTS = (5, 2, 1)
BINS = 1 << 14
TOLERANCE = 1e-6  # by which part of its target a source's expected words may miss it


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blank, tab, line feed, vertical tab, form feed and return."""
    words = F.char_length(F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), BLANKS, ""))
    return F.coalesce(words, F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """Word target of each source (``source, source_size, target``).

    Sources in code-point order, null last, have ``weights`` in turn and share ``share`` times all words; a
    source gets at most ``max_copies`` times its own words, and what is over goes to the others by weight.
    ``sizes`` has one row per source, which is what the window below orders.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    cap = max_copies * F.col("source_size")
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("full_at", cap / F.col("weight"))
    everyone = Window.partitionBy(F.lit(1))
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / open_weight)
    # Taking sources as full in turn, the level first fits at the one that is not; if all are full, each stands at its limit.
    level = level.withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everyone))
    return level.select("source", "source_size", F.least(
        cap.cast("double"), F.coalesce(F.col("weight") * F.col("level"), cap.cast("double"))).alias("target"))


def _newton(counts: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """One guarded Newton step for every source: a step outside the bracket is replaced by its middle.

    A solved tilt is an end of its bracket, so the ends belong to it. ``miss`` is the relative error before the step.
    """
    rate = 1 / (1 + F.exp(-F.col("tilt") * F.col("x")))
    words = F.col("x") * F.col("n")
    moments = (counts.join(tilts, "source_key")
               .groupBy("source_key", "tilt", "low", "high", "goal")
               .agg(F.sum(max_copies * words * rate).alias("got"),
                    F.sum(max_copies * words * F.col("x") * rate * (1 - rate)).alias("slope")))
    over = F.col("got") > F.col("goal")
    low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
    step = F.col("tilt") - (F.col("got") - F.col("goal")) / F.greatest(F.col("slope"), F.lit(1e-300))
    return moments.select("source_key", F.when((step >= low) & (step <= high), step).otherwise((low + high) / 2).alias("tilt"),
                          low.alias("low"), high.alias("high"), "goal", (F.abs(F.col("got") - F.col("goal")) / F.col("goal")).alias("miss"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple = WEIGHTS, share: float = 1.5, max_copies: int = 2,
                steps: int = 4) -> DataFrame:
    """How often the mix takes each document.

    Returns all columns of ``docs`` plus ``size``, ``source_size``, ``target`` and ``copies`` (0 to
    ``max_copies``). Documents without words get no copies; a null source is a source of its own. Equal rows
    may differ in their copies by one. The outcome depends on the rows alone, not on their partitions.
    """
    kept = docs.drop("source_size", "target", "copies")
    names = [F.col(f"`{name}`") for name in kept.columns if name != "size"]
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    rows, columns = set_aside(kept.select(*names, size.alias("size")), "doc_id", "source", "size")
    rows = rows.withColumn("source_key", key)
    # Texts are read twice: here for their sizes, and at the end for the rows that are returned.
    sized = materialize(docs.select("doc_id", "source", size.alias("size"), key.alias("source_key")))
    counts = materialize(sized.groupBy("source_key", "source", "size").agg(F.count("*").alias("n")))
    sizes = counts.groupBy("source_key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                                       F.sum("n").alias("docs"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"))
    targets = materialize(source_targets(sizes.select("source", "source_size"), weights, share, max_copies)
                          .join(sizes.select("source_key", F.col("source").alias("of"), "docs", "least"),
                                F.col("source").eqNullSafe(F.col("of"))).drop("of", "source"))
    mean = F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9))
    scaled = materialize(counts.join(targets, "source_key")
                         .select("source_key", (F.col("size") / mean).alias("x"), "n").where("x > 0"))
    # At this tilt the smallest document has the source's mean rate, so the solution lies between it and 0.
    full = max_copies * F.col("source_size")
    bound = F.log(F.col("target") / (full - F.col("target"))) * mean / F.col("least")
    tilts = targets.where((F.col("target") > 0) & (F.col("target") < full)).select(
        "source_key", F.lit(0.0).alias("tilt"), F.least(bound, F.lit(0.0)).alias("low"), F.greatest(bound, F.lit(0.0)).alias("high"),
        (F.col("target") / mean).alias("goal"))
    solved = False
    while not solved:
        for _ in range(steps):
            tilts = _newton(scaled, tilts, max_copies)
        tilts = materialize(tilts)
        # A bracket as narrow as numbers allow is solved too, however much its source still misses.
        narrow = F.col("high") - F.col("low") <= 1e-14 * F.greatest(F.abs("high"), F.abs("low"))
        solved = tilts.where((F.col("miss") > TOLERANCE) & ~narrow).isEmpty()
    goals = targets.join(tilts.select("source_key", "tilt"), "source_key", "left").select(
        "source_key", "source_size", "target", F.col("tilt"), mean.alias("mean"))
    rate = F.when(F.col("target") >= max_copies * F.col("source_size"), F.lit(float(max_copies))).otherwise(
        F.coalesce(max_copies / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean"))), F.lit(0.0)))
    rated = lambda df: df.join(goals, "source_key").withColumn("rate", rate)
    return _round_to_copies(rated(sized), rated(rows), columns, max_copies)


def _round_to_copies(sized: DataFrame, rated: DataFrame, columns: list[Column], max_copies: int) -> DataFrame:
    """Whole copies from rates: copy ``k`` of a document is due at ``k - rate - chance``, and each source takes
    its copies in that order until its target is met. A histogram of due times finds the bin in which that
    happens; only the documents of this bin are ordered one by one."""
    chance = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit("copies")), F.lit(1 << 40)) / float(1 << 40))
    first_due = F.when(F.col("size") > 0, 1 - F.col("rate") - chance)
    sized, rated = sized.withColumn("first_due", first_due), rated.withColumn("first_due", first_due)
    due = [F.col("first_due") + k for k in range(max_copies)]
    bin_of = lambda at: F.floor((at + max_copies) / (2.0 * max_copies) * BINS)
    narrow = sized.where("size > 0").select(
        "source_key", "doc_id", "size", "target", F.explode(F.array(*due)).alias("due")).withColumn("bin", bin_of(F.col("due")))
    bins = narrow.groupBy("source_key", "target", "bin").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source_key").orderBy("bin"))
    edge = materialize(bins.withColumn("upto", running).where(F.col("upto") > F.col("target"))
                       .groupBy("source_key").agg(F.min(F.struct("bin", (F.col("upto") - F.col("words")).alias("before"))).alias("edge"))
                       .select("source_key", F.col("edge.bin").alias("edge_bin"), F.col("edge.before").alias("before")))
    in_order = Window.partitionBy("source_key").orderBy("due", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    last = (narrow.join(edge, "source_key").where("bin = edge_bin")
            .withColumn("upto", F.col("before") + F.sum("size").over(in_order))
            .where(F.col("upto") - F.col("size") / 2 <= F.col("target"))
            .groupBy("source_key").agg(F.max(F.struct("due", "doc_id")).alias("last")))
    limits = edge.join(last, "source_key", "left")
    # Without an edge the source takes everything that its target allows: all copies.
    taken = sum(
        (F.when(F.col("edge_bin").isNull() | (bin_of(at) < F.col("edge_bin"))
                | ((bin_of(at) == F.col("edge_bin")) & (F.struct(at.alias("due"), F.col("doc_id")) <= F.col("last"))), 1)
         .otherwise(0) for at in due), F.lit(0))
    return rated.join(limits, "source_key", "left").select(
        *columns, "source_size", "target", F.when(F.col("size") > 0, taken).otherwise(0).cast("int").alias("copies"))
