"""Directory screening presets.

One pipeline covers four policies. ``strict``, ``hinted`` and ``lenient`` are the
per-category crawl policies; ``repair`` is the policy for replacing rows whose
address names another city.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Preset:
    name: str
    first_term_only: bool        # search only the category's first term
    pages: int                   # search pages per term (0-based)
    offset_always: bool          # write start= even on the first page
    cap_factor: int | None       # per page: cap_factor x the rows still needed
    suffix_rule: bool            # reject names that end with a blocked suffix
    primary_rule: bool           # reject when the first tag is a primary reject
    closure_check: bool          # reject businesses marked closed
    untagged: str                # no detail tags: "reject", "hint" or "accept"
    required: tuple              # fields a directory row must have
    detail_missing: str          # no usable detail page: "accept" or "skip"
    website_param_first: bool    # redirect parameter before link text
    unique: bool                 # a URL selected by an earlier city is unavailable
    merge_keeps: str | None      # other sources kept by the merge: "any" or "market"
    merge_dedup: bool            # dedup by profile URL after merging
    logs: bool                   # write audit and rejected records
    cut_pages: bool              # stop at the first failed or empty page


STRICT = Preset("strict", False, 3, False, 3, True, True, True, "reject",
                ("phone", "website", "business_image_url"), "accept", True, True, "any", True, True, True)
HINTED = Preset("hinted", False, 3, False, 3, True, False, False, "hint",
                ("phone", "website", "business_image_url"), "accept", False, True, "market", True, False, True)
LENIENT = Preset("lenient", True, 4, False, 3, False, False, False, "hint",
                 ("phone", "website"), "accept", False, False, "market", False, False, True)
REPAIR = Preset("repair", True, 5, True, None, False, False, False, "accept",
                ("phone",), "skip", False, True, None, False, False, False)

PRESETS = {p.name: p for p in (STRICT, HINTED, LENIENT, REPAIR)}

# Crawl policy of each category that has directory search terms.
PRESET_BY_CATEGORY = {
    "cycling_outdoors": "strict",
    "pottery_ceramics": "hinted",
    "tea_coffee": "lenient",
}


def preset_for(category: str, default: str = "strict") -> Preset:
    return PRESETS[PRESET_BY_CATEGORY.get(category, default)]


def preset_name_col(category_col: Column, default: str, mapping: dict | None = None) -> Column:
    """Preset name of each row's category as a column; unknown categories get ``default``."""
    mapping = PRESET_BY_CATEGORY if mapping is None else mapping
    expr = F.lit(default)
    for cat, name in mapping.items():
        expr = F.when(category_col == cat, F.lit(name)).otherwise(expr)
    return expr


def preset_flag(preset_col: Column, attribute: str) -> Column:
    """Boolean column: the given preset attribute for each row's preset."""
    names = [p.name for p in PRESETS.values() if getattr(p, attribute)]
    return preset_col.isin(*names) if names else F.lit(False)
