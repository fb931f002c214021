"""Extraction jobs: usable pages to raw fields, then typed fields.

Each job runs one Arrow-batched Python pass (``mapInArrow``) over the pages of one
kind, emitting only raw strings located by ``harvestry.functions.html``. Every
cleaning step afterwards is a Spark expression. Pages are narrowed (kind, usable,
requested URLs) before the Python step, since Catalyst cannot push filters
through it.
"""

from __future__ import annotations

import io
import os
import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry.functions import html as hx
from harvestry.functions import text as tx

_shipped: set = set()


def ship_package(spark) -> None:
    """Make this package importable in Python workers (once per application)."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    import harvestry

    root = os.path.dirname(os.path.abspath(harvestry.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    import tempfile

    folder = tempfile.mkdtemp(prefix="harvestry-pkg-")
    path = os.path.join(folder, "harvestry.zip")
    with open(path, "wb") as out:
        out.write(buf.getvalue())
    sc.addPyFile(path)
    _shipped.add(app)


def _arrow_type(dt):
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


def map_pages(pages: DataFrame, locate, out_schema: T.StructType, carry: tuple = ()) -> DataFrame:
    """Run ``locate(url, html) -> iterable of dicts`` over (url, html) rows in Arrow batches.

    Every record also gets its page's ``carry`` columns, so that pages need not be joined back.
    """
    out_schema = T.StructType([*out_schema.fields, *[pages.schema[name] for name in carry]])
    ship_package(pages.sparkSession)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])
    names = [f.name for f in out_schema.fields]

    def run(batches):
        for batch in batches:
            urls = batch.column("url").to_pylist()
            docs = batch.column("html").to_pylist()
            cols = {n: [] for n in names}
            carried = batch.select(list(carry)).to_pylist() if carry else [{}] * len(urls)
            for url, doc, page in zip(urls, docs, carried):
                if doc is None:
                    continue
                for rec in locate(url, doc):
                    rec = {**rec, **page}
                    for n in names:
                        cols[n].append(rec.get(n))
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return pages.select("url", "html", *carry).mapInArrow(run, out_schema)


S, I, D, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
ARR = T.ArrayType(S)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ----------------------------------------------------------- JSON-LD fields

STRUCTURED_SCHEMA = _schema(("url", S), ("address", S), ("rating", D), ("tags", ARR), ("brand", S))


def _locate_structured(url, doc):
    found = hx.structured_fields(hx.json_ld_blocks(hx.parse(doc)))
    return [{"url": url, **found}]


def structured_data(pages: DataFrame, carry: tuple = ()) -> DataFrame:
    """First usable address, rating, tag list and brand of each page's JSON-LD blocks."""
    return map_pages(pages, _locate_structured, STRUCTURED_SCHEMA, carry)


# --------------------------------------------------------------- marketplace

CARD_SCHEMA = _schema(
    ("url", S), ("pos", I), ("href", S), ("title", S), ("price", S), ("seller", S),
    ("rating_raw", S), ("photo", S), ("card_text", S),
)
AD_MARKER = "ad by market seller"


def _locate_cards(url, doc):
    return [{"url": url, "pos": i, **card} for i, card in enumerate(hx.product_cards(hx.parse(doc)))]


def marketplace_link(href: Column) -> Column:
    """Relative links get the marketplace origin; everything is cut at the first ``?``."""
    absolute = F.when(href.startswith("/"), F.concat(F.lit(tx.MARKETPLACE_ORIGIN), href)).otherwise(href)
    return tx.cut_query(absolute)


def product_cards(pages: DataFrame, carry: tuple = ()) -> DataFrame:
    """Category pages to product cards (url, pos, is_ad, store_name, description, price, ...)."""
    raw = map_pages(pages, _locate_cards, CARD_SCHEMA, carry)
    kept = raw.filter(
        F.col("href").isNotNull() & (F.col("href") != "")
        & F.col("title").isNotNull() & (F.col("title") != "")
        & F.col("price").isNotNull() & (F.col("price") != "")
    )
    return kept.select(
        "url", "pos",
        F.coalesce(F.lower("card_text").contains(AD_MARKER), F.lit(False)).alias("is_ad"),
        F.col("seller").alias("store_name"),
        F.col("title").alias("description"),
        "price",
        tx.normalize_rating("rating_raw").alias("star_rating"),
        marketplace_link(F.col("href")).alias("product_url"),
        F.col("photo").alias("photo_url"), *carry,
    )


SELLER_SCHEMA = _schema(("url", S), ("store_name", S))


def _locate_seller(url, doc):
    root = hx.parse(doc)
    return [{"url": url, "store_name": hx.listing_seller(root, hx.json_ld_blocks(root))}]


def listing_sellers(pages: DataFrame) -> DataFrame:
    """Listing pages to (product_url, store_name)."""
    return map_pages(pages, _locate_seller, SELLER_SCHEMA).select(
        F.col("url").alias("product_url"), "store_name")


SHOP_SCHEMA = _schema(
    ("url", S), ("location", S), ("rating_raw", S), ("icon_srcset", S), ("icon_src", S), ("ld_rating", D),
)


def _locate_shop(url, doc):
    root = hx.parse(doc)
    found = hx.structured_fields(hx.json_ld_blocks(root))
    return [{"url": url, **hx.shop_profile(root), "ld_rating": found["rating"]}]


def shop_segment(url: Column) -> Column:
    """Path segment after ``/shop/`` up to the next ``/`` or ``?``."""
    return F.regexp_extract(url, r"/shop/([^/?]*)", 1)


def shop_profiles(pages: DataFrame) -> DataFrame:
    """Shop pages to (shop_name, location, rating, icon_url, shop_url)."""
    raw = map_pages(pages, _locate_shop, SHOP_SCHEMA)
    icon = F.when(~tx.is_blank("icon_srcset"), tx.srcset_last("icon_srcset")).otherwise(F.col("icon_src"))
    return raw.select(
        shop_segment(F.col("url")).alias("shop_name"),
        "location",
        F.coalesce("ld_rating", tx.normalize_rating("rating_raw")).alias("rating"),
        tx.blank_to_null(icon).alias("icon_url"),
        F.col("url").alias("shop_url"),
    )


# ----------------------------------------------------------------- directory

ANCHOR_SCHEMA = _schema(("url", S), ("anchor_ord", I), ("href", S), ("text", S))


def _locate_biz_anchors(url, doc):
    return [{"url": url, "anchor_ord": i, **a} for i, a in enumerate(hx.anchors(hx.parse(doc), "/biz/"))]


def business_anchors(pages: DataFrame, carry: tuple = ()) -> DataFrame:
    """Every anchor whose href starts with ``/biz/`` (raw text, no separator), in order."""
    return map_pages(pages, _locate_biz_anchors, ANCHOR_SCHEMA, carry)


TAG_SPAN_SCHEMA = _schema(("url", S), ("span_ord", I), ("tags_text", S))


def _locate_tag_spans(url, doc):
    return [{"url": url, "span_ord": i, "tags_text": t}
            for i, t in enumerate(hx.spans_with_class(hx.parse(doc), "tag-text"))]


def tag_spans(pages: DataFrame, carry: tuple = ()) -> DataFrame:
    return map_pages(pages, _locate_tag_spans, TAG_SPAN_SCHEMA, carry)


PARAGRAPH_SCHEMA = _schema(("url", S), ("element_ord", I), ("text", S))


def _locate_paragraphs(url, doc):
    return [{"url": url, "element_ord": i, "text": t} for i, t in enumerate(hx.paragraphs(hx.parse(doc)))]


def paragraphs(pages: DataFrame, carry: tuple = ()) -> DataFrame:
    return map_pages(pages, _locate_paragraphs, PARAGRAPH_SCHEMA, carry)


# North American phone number: optional "(", 3-3-4 ASCII digits, separators of
# space, no-break space, ".", "-" or ")"; never inside a longer digit run.
_SEP = "[  .\\-)]"
CARD_PHONE = rf"(?<![0-9])\(?[0-9]{{3}}{_SEP}*[0-9]{{3}}{_SEP}*[0-9]{{4}}(?![0-9])"
DETAIL_PHONE = rf"(?<![0-9])\(?[0-9]{{3}}{_SEP}+[0-9]{{3}}{_SEP}+[0-9]{{4}}(?![0-9])"


def find_phone(text: Column, detail: bool) -> Column:
    """First phone number in ``text`` as written; NULL when there is none."""
    found = F.regexp_extract(text, DETAIL_PHONE if detail else CARD_PHONE, 0)
    return F.when(found != "", found)


BUSINESS_CARD_SCHEMA = _schema(
    ("url", S), ("card_ord", I), ("href", S), ("names", ARR), ("labels", ARR), ("tags", S), ("lines", ARR), ("images", ARR),
)


def _locate_business_cards(url, doc):
    return [{"url": url, "card_ord": i, **card} for i, card in enumerate(hx.business_cards(hx.parse(doc)))]


def business_cards(pages: DataFrame) -> DataFrame:
    """Raw business cards of search pages, in page order."""
    return map_pages(pages, _locate_business_cards, BUSINESS_CARD_SCHEMA)


DETAIL_SCHEMA = _schema(
    ("url", S), ("phone_link", S), ("lines", ARR), ("redirects", T.ArrayType(_schema(("href", S), ("text", S)))),
    ("website_link", S), ("address", S), ("image", S), ("category_links", ARR),
    ("ld_address", S), ("ld_rating", D), ("ld_tags", ARR),
)


def _locate_details(url, doc):
    root = hx.parse(doc)
    data = hx.structured_fields(hx.json_ld_blocks(root))
    return [{"url": url, **hx.business_details(root), **{f"ld_{name}": value for name, value in data.items()}}]


def business_details(pages: DataFrame) -> DataFrame:
    """Raw strings of detail pages, one row per page."""
    return map_pages(pages, _locate_details, DETAIL_SCHEMA)
