"""Row checks shared by screening, repair and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import is_blank, is_missing, lower_letters, strip_ws
from harvestry.sources.tables import checked_broadcast

PLACEHOLDER_IMAGE_MARKER = "default_avatar"
# Fields a directory row must have, per preset, in reporting order.
REQUIRED_BY_PRESET = {
    "strict": ("phone", "website", "business_image_url"),
    "hinted": ("phone", "website", "business_image_url"),
    "lenient": ("phone", "website"),
    "repair": ("phone",),
}


def city_aliases(city_exceptions: DataFrame) -> DataFrame:
    """Exceptions keyed by lower-cased city: ``city_key``, ``address_alias``, ``search_location``."""
    folded = city_exceptions.groupBy(lower_letters("city").alias("city_key")).agg(
        F.min(F.struct("city", "address_alias", "search_location")).alias("x")
    ).select("city_key", "x.address_alias", "x.search_location")
    return checked_broadcast(folded, "city_exceptions#folded")


def with_alias(df: DataFrame, aliases: DataFrame, city: str = "city") -> DataFrame:
    return df.join(aliases, lower_letters(df[city]) == aliases["city_key"], "left").drop("city_key")


def city_passes(address, city, alias: Column) -> Column:
    """Blank address, or the lower-cased address contains the alias (else the city)."""
    target = F.coalesce(alias, lower_letters(city))
    hit = F.coalesce(F.contains(lower_letters(address), target), F.lit(False))
    return is_blank(address) | hit


def image_missing(c) -> Column:
    s = strip_ws(c)
    return is_missing(c) | (F.length(s) < 5) | F.coalesce(s.contains(PLACEHOLDER_IMAGE_MARKER), F.lit(False))


def missing_fields(preset_col: Column, phone="phone", website="website", image="business_image_url") -> Column:
    """Array of the required field names a row lacks under its preset."""
    checks = {
        "phone": is_missing(phone),
        "website": is_missing(website),
        "business_image_url": image_missing(image),
    }

    def for_preset(fields):
        return F.array_compact(F.array(*[F.when(checks[f], F.lit(f)) for f in fields]))

    expr = for_preset(REQUIRED_BY_PRESET["repair"])
    for name in ("lenient", "hinted", "strict"):
        expr = F.when(preset_col == name, for_preset(REQUIRED_BY_PRESET[name])).otherwise(expr)
    return expr
