"""Screening rules as columns.

``screen_rules`` is a long table (category, kind, keyword). It is folded into one
row per category with a sorted keyword array per kind; that tiny table is joined
to the facts on category, and every test below is a higher-order expression over
those arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.text import col, rstrip_ws, strip_ws
from harvestry.sources.tables import checked_broadcast

RULE_KINDS = (
    "allow", "reject", "service", "primary_reject", "name_keyword", "name_suffix",
    "name_hint", "card_hint", "suspicious",
)


def rule_arrays(screen_rules: DataFrame, key: str = "screen_rules") -> DataFrame:
    """One row per category: ``r_<kind>`` = sorted distinct keywords (trimmed, lower-cased)."""
    clean = screen_rules.select(
        "category",
        F.lower(strip_ws("kind")).alias("kind"),
        F.lower(strip_ws("keyword")).alias("keyword"),
    )
    aggs = [
        F.array_sort(F.collect_set(F.when(F.col("kind") == k, F.col("keyword")))).alias(f"r_{k}")
        for k in RULE_KINDS
    ]
    folded = clean.groupBy("category").agg(*aggs)
    return checked_broadcast(folded, key + "#folded")


def with_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach the rule arrays of each row's category (empty arrays when none)."""
    joined = df.join(rules, "category", "left")
    for k in RULE_KINDS:
        joined = joined.withColumn(f"r_{k}", F.coalesce(F.col(f"r_{k}"), F.array().cast("array<string>")))
    return joined


def drop_rules(df: DataFrame) -> DataFrame:
    return df.drop(*[f"r_{k}" for k in RULE_KINDS])


def any_contained(text: Column, keywords: Column) -> Column:
    """True when ``text`` contains any keyword; NULL text contains nothing."""
    return F.coalesce(F.exists(keywords, lambda k: F.contains(text, k)), F.lit(False)) & text.isNotNull()


def first_contained(text: Column, keywords: Column) -> Column:
    """The first keyword (array order) that ``text`` contains, else NULL."""
    return F.try_element_at(F.filter(keywords, lambda k: F.contains(text, k)), F.lit(1))


def name_verdict(name, suffix_rule: Column) -> tuple[Column, Column]:
    """(rejected, reason) for a business name: blocked keyword inside, or blocked suffix at the end."""
    n = F.lower(col(name))
    by_keyword = first_contained(n, F.col("r_name_keyword"))
    trimmed = rstrip_ws(n)
    by_suffix = F.try_element_at(F.filter(F.col("r_name_suffix"), lambda s: F.endswith(trimmed, s)), F.lit(1))
    reason = F.when(n.isNull(), F.lit(None)).otherwise(
        F.coalesce(by_keyword, F.when(suffix_rule, by_suffix))
    )
    return reason.isNotNull(), reason


def split_tags(text) -> Column:
    """Tag text split on commas, each stripped and lower-cased, empty ones dropped."""
    parts = F.transform(F.split(col(text), ","), lambda t: F.lower(strip_ws(t)))
    return F.filter(parts, lambda t: t != "")


def classify_tags(tags: Column, primary_rule: Column) -> tuple[Column, Column]:
    """(accepted, reason) for a list of tags under the row's rule arrays.

    First rule that fires decides: no tags ("empty"); primary reject on the first tag
    (strict only); a reject keyword inside a tag (the first offending tag, exact match
    first, else the alphabetically first keyword); a tag that contains or is contained
    in an allow keyword (accepted, that tag); only service tags ("service");
    otherwise "no_match".
    """
    reject = F.col("r_reject")
    allow = F.col("r_allow")
    service = F.col("r_service")
    first_tag = F.try_element_at(tags, F.lit(1))

    def reject_reason_of(t):
        exact = F.try_element_at(F.filter(reject, lambda k: k == t), F.lit(1))
        inside = F.try_element_at(F.filter(reject, lambda k: F.contains(t, k)), F.lit(1))
        return F.coalesce(exact, inside)

    offending = F.try_element_at(F.filter(tags, lambda t: F.exists(reject, lambda k: F.contains(t, k))), F.lit(1))
    allowed = F.try_element_at(
        F.filter(tags, lambda t: F.exists(allow, lambda k: F.contains(t, k) | F.contains(k, t))), F.lit(1)
    )
    all_service = F.forall(tags, lambda t: F.exists(service, lambda k: F.contains(t, k)))
    n = F.size(tags)
    primary_hit = primary_rule & F.array_contains(F.col("r_primary_reject"), first_tag)

    reason = (
        F.when(tags.isNull() | (n == 0), F.lit("empty"))
        .when(primary_hit, first_tag)
        .when(offending.isNotNull(), reject_reason_of(offending))
        .when(allowed.isNotNull(), allowed)
        .when(all_service, F.lit("service"))
        .otherwise(F.lit("no_match"))
    )
    accepted = (n > 0) & ~F.coalesce(primary_hit, F.lit(False)) & offending.isNull() & allowed.isNotNull()
    return F.coalesce(accepted, F.lit(False)), reason


def name_hint(name) -> Column:
    """The lower-cased name contains a hint keyword; NULL names contain nothing."""
    return any_contained(F.lower(col(name)), F.col("r_name_hint"))


def untagged_verdict(name, preset_col: Column) -> Column:
    """Verdict for a business whose detail page has no tags, by preset."""
    return (
        F.when(preset_col == "strict", F.lit(False))
        .when(preset_col.isin("hinted", "lenient"), name_hint(name))
        .otherwise(F.lit(True))
    )


def suspicious(categories_text) -> Column:
    return any_contained(F.lower(col(categories_text)), F.col("r_suspicious"))
