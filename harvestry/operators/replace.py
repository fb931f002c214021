"""In-place replacement of rows: the i-th replacement of a city takes the place of
its i-th misplaced row, and a row without a replacement stays as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_in_place(rows: DataFrame, misplaced: DataFrame, replacements: DataFrame,
                     fields: list[str], city_keys: list[str]) -> DataFrame:
    """Swap ``fields`` of misplaced rows for their city's replacement of the same slot.

    ``misplaced``: (row_ord, *city_keys, slot). ``replacements``: (*city_keys, slot, *fields).
    Adds ``replaced``. The row count never changes.
    """
    new = replacements.select(*[F.col(k).alias(f"_new_{k}") for k in [*city_keys, "slot"]],
                              *[F.col(f).alias(f"_field_{f}") for f in fields])
    # Only misplaced rows meet the replacements, so the other rows of a large city stay out of this join.
    same_slot = F.lit(True)
    for k in [*city_keys, "slot"]:
        same_slot = same_slot & F.col(k).eqNullSafe(F.col(f"_new_{k}"))
    found = misplaced.join(new, same_slot).select("row_ord", *[f"_field_{f}" for f in fields], F.lit(True).alias("_matched"))
    joined = rows.join(found, "row_ord", "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    out = joined
    for f in fields:
        out = out.withColumn(f, F.when(hit, F.col(f"_field_{f}")).otherwise(F.col(f)))
    return out.withColumn("replaced", hit).drop("_matched", *[f"_field_{f}" for f in fields])
