"""Cleaning expressions over text columns.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

MARKETPLACE_ORIGIN = "https://market.example"
DIRECTORY_ORIGIN = "https://finder.example"
DIRECTORY_SOURCE = "finder.example"
MARKETPLACE_SOURCE = "market.example"
SHOP_URL_PREFIX = "https://market.example/shop/"

# Thumbnail size tokens that are swapped for the full-size token.
THUMBNAIL_TOKENS = ("il_340x270", "il_75x75")
FULL_SIZE_TOKEN = "il_fullxfull"
PLACEHOLDER_IMAGE_MARKER = "default_avatar"

# Navigation labels that search pages render as business links.
NAVIGATION_LABELS = ("Home", "Next", "Previous", "More")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` removes spaces only)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def rstrip_ws(c) -> Column:
    return F.regexp_replace(col(c), r"(?U)\s+$", "")


def lower_letters(c) -> Column:
    """Lower-cases each letter by itself: not by its place in a word, as ``lower`` does with a sigma, nor to two."""
    return F.lower(F.translate(col(c), "\u0130\u03a3", "i\u03c3"))


def is_blank(c) -> Column:
    """True for NULL or text that is empty after stripping whitespace."""
    return col(c).isNull() | (strip_ws(c) == "")


def blank_to_null(c) -> Column:
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(col(c))


def is_missing(c) -> Column:
    """Missing as stored by earlier runs: NULL, blank, or the text N/A."""
    return is_blank(c) | (strip_ws(c) == "N/A")


def na_if_missing(c) -> Column:
    return F.when(is_missing(c), F.lit("N/A")).otherwise(col(c))


def source_is(c, site: str) -> Column:
    """Source column compared trimmed and lower-cased; NULL never matches."""
    return F.coalesce(F.lower(strip_ws(c)) == site, F.lit(False))


def round2(x: Column) -> Column:
    """Round a double to 2 places, ties to even on its exact binary value.

    ``format_number`` rounds the binary value (4.675 is stored just below 4.675,
    so it gives 4.67), unlike ``round``/``bround`` which round the decimal text.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def parse_number(c) -> Column:
    """A double from plain decimal text (stripped); anything else gives NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def normalize_rating(c) -> Column:
    """Rating text to a number rounded to 2 places; unparseable text gives NULL."""
    return round2(parse_number(c))


def normalize_price(c) -> Column:
    """Price text without ``$`` and commas, as decimal(18,2); NULL unless a plain number."""
    s = strip_ws(F.translate(col(c), "$,", ""))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("decimal(18,2)"))


def normalize_image(c) -> Column:
    """Full-size image URL: thumbnail tokens swapped, last srcset entry, placeholders blanked."""
    s = strip_ws(c)
    for token in THUMBNAIL_TOKENS:
        s = F.replace(s, F.lit(token), F.lit(FULL_SIZE_TOKEN))
    last_entry = strip_ws(F.try_element_at(F.split(s, ","), F.lit(-1)))
    url = F.when(s.contains(","), F.split(last_entry, r"(?U)\s+").getItem(0)).otherwise(s)
    bad = (
        is_blank(url) | (strip_ws(url) == "N/A") | (F.length(url) < 5)
        | url.contains(PLACEHOLDER_IMAGE_MARKER)
    )
    return F.when(bad, F.lit(None).cast("string")).otherwise(url)


def srcset_last(c) -> Column:
    """URL part of the last entry of a ``srcset`` list (not the widest)."""
    last_entry = strip_ws(F.try_element_at(F.split(col(c), ","), F.lit(-1)))
    return F.split(last_entry, r"(?U)\s+").getItem(0)


def cut_query(c) -> Column:
    """Text before the first ``?``."""
    return F.substring_index(col(c), "?", 1)


def normalize_url(c) -> Column:
    """Cut at ``?``, make ``/...`` links absolute on the directory site, add a scheme to bare hosts."""
    cut = cut_query(c)
    absolute = F.when(cut.startswith("/"), F.concat(F.lit(DIRECTORY_ORIGIN), cut)).otherwise(cut)
    with_scheme = F.when(~absolute.contains("://"), F.concat(F.lit("https://"), absolute)).otherwise(absolute)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(with_scheme)


# Opening-hours prefix: "Open until"/"Closed now", any text, then a time whose hour
# digit is followed by AM/PM at a word boundary, and the spaces after it.
HOURS_PREFIX = r"(?iU)^\s*(open until|closed now).*?\d[\d:.]*\s*[ap]m\b\s*"


def strip_hours(c) -> Column:
    return strip_ws(F.regexp_replace(col(c), HOURS_PREFIX, ""))


def city_state(city, state) -> Column:
    return F.concat(F.coalesce(col(city), F.lit("")), F.lit(", "), F.coalesce(col(state), F.lit("")))


def clean_address(c, city="city", state="state") -> Column:
    """Address without opening hours; a blank result becomes "city, state"."""
    s = strip_hours(c)
    return F.when(is_blank(s), city_state(city, state)).otherwise(s)


def clean_name(c) -> Column:
    """Anchor text to a business name: 2..100 characters, leading rank removed, no navigation labels."""
    raw = col(c)
    stripped = F.regexp_replace(raw, r"^\d+\.\s*", "")
    ok_len = (F.length(raw) >= 2) & (F.length(raw) <= 100)
    bad = (stripped == "") | stripped.isin(*NAVIGATION_LABELS)
    return F.when(ok_len & ~bad, stripped)


def category_slug(name) -> Column:
    s = F.lower(col(name))
    s = F.replace(s, F.lit(" / "), F.lit("_"))
    s = F.replace(s, F.lit(" & "), F.lit("_"))
    return F.replace(s, F.lit(" "), F.lit("_"))


def category_title(name) -> Column:
    return F.substring(F.replace(col(name), F.lit("/"), F.lit("-")), 1, 31)


def form_encode(c) -> Column:
    """``application/x-www-form-urlencoded`` in UTF-8: space as +, other bytes but ``._-~`` as %XX."""
    enc = F.url_encode(col(c))  # Java URLEncoder: keeps * and encodes ~
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def percent_encode(c) -> Column:
    """Percent-encoding in UTF-8 with only letters, digits and ``._-~`` kept (space as %20)."""
    return F.replace(form_encode(c), F.lit("+"), F.lit("%20"))
