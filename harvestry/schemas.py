"""Declared schemas of every input and output table.

Inputs are always read with these schemas so that a drifted file fails loudly
instead of silently changing types.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DATE = T.TimestampType(), T.DateType()
PRICE = T.DecimalType(18, 2)


def struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CAPTURES = struct(
    ("page_id", L), ("url", S), ("kind", S), ("category", S), ("attempt", I),
    ("fetched_at", TS), ("http_status", I), ("html", S),
)
PRIOR_DIRECTORY = struct(
    ("row_ord", L), ("category", S), ("state", S), ("city", S), ("business_name", S),
    ("address", S), ("phone", S), ("star_rating", S), ("website", S), ("profile_url", S),
    ("business_image_url", S), ("source", S),
)
PRIOR_MARKETPLACE = struct(
    ("row_ord", L), ("category", S), ("state", S), ("city", S), ("store_name", S),
    ("item_description", S), ("price", S), ("star_rating", S), ("product_url", S),
    ("product_photo_url", S),
)
GEO_CITIES = struct(
    ("city_idx", L), ("state", S), ("abbrev", S), ("city", S), ("state_ord", I),
    ("city_ord", I), ("postal_code", S),
)
CITY_EXCEPTIONS = struct(("city", S), ("address_alias", S), ("search_location", S))
CATEGORIES = struct(("category", S), ("name", S), ("category_ord", I))
SUBCATEGORIES = struct(("category", S), ("sub_ord", I), ("label", S), ("path", S))
SEARCH_TERMS = struct(("category", S), ("term_ord", I), ("term", S))
SCREEN_RULES = struct(("category", S), ("kind", S), ("keyword", S))
RUN_METADATA = struct(("category", S), ("date_extracted", DATE), ("source", S), ("row_count", L))
PROGRESS = struct(
    ("category", S), ("stage", S), ("state", S), ("city", S), ("shop_name", S),
    ("committed_at", TS),
)
PRIOR_REJECTED = struct(
    ("reject_id", L), ("rejected_from", S), ("state", S), ("city", S), ("name", S), ("categories", S),
    ("phone", S), ("website", S), ("address", S), ("rating", S), ("profile_url", S), ("image_url", S),
    ("reject_reason", S),
)
REVIEW_DECISIONS = struct(("category", S), ("profile_url", S), ("decision", S), ("decided_at", TS))

TABLES = {
    "captures": CAPTURES,
    "prior_directory": PRIOR_DIRECTORY,
    "prior_marketplace": PRIOR_MARKETPLACE,
    "geo_cities": GEO_CITIES,
    "city_exceptions": CITY_EXCEPTIONS,
    "categories": CATEGORIES,
    "subcategories": SUBCATEGORIES,
    "search_terms": SEARCH_TERMS,
    "screen_rules": SCREEN_RULES,
    "run_metadata": RUN_METADATA,
    "progress": PROGRESS,
    "prior_rejected": PRIOR_REJECTED,
    "review_decisions": REVIEW_DECISIONS,
}

# Output tables.
DIRECTORY = struct(
    ("category", S), ("ord", L), ("state", S), ("city", S), ("business_name", S),
    ("address", S), ("phone", S), ("star_rating", D), ("website", S), ("profile_url", S),
    ("business_image_url", S), ("source", S),
)
DIRECTORY_COLUMNS = [f.name for f in DIRECTORY.fields]
MARKETPLACE = struct(
    ("category", S), ("ord", L), ("state", S), ("city", S), ("store_name", S),
    ("item_description", S), ("price", PRICE), ("price_raw", S), ("star_rating", D),
    ("product_url", S), ("product_photo_url", S),
)
MARKETPLACE_COLUMNS = [f.name for f in MARKETPLACE.fields]
AUDIT = struct(
    ("category", S), ("state", S), ("city", S), ("name", S), ("categories", S),
    ("profile_url", S), ("suspicious", B),
)
REJECTED = struct(
    ("category", S), ("state", S), ("city", S), ("name", S), ("categories", S),
    ("phone", S), ("website", S), ("address", S), ("rating", D), ("profile_url", S),
    ("image_url", S), ("rejected_from", S), ("reject_reason", S),
)
