"""Extraction rules on small pages built here (all markup, names and links are made up for the test)."""

import pytest

from harvestry.functions import html as hx
from harvestry.operators import extract as ex


def _pages(spark, docs):
    return spark.createDataFrame(list(docs.items()), "url string, html string")


CATEGORY_PAGE = """
<html><body>
<div data-listing-id="1">
  <a class="listing-link" href="/listing/11/blue-mug?ref=grid">Blue mug</a>
  <h3>  Tea &amp; <b>Cups</b> </h3>
  <span class="currency-value">24.00</span>
  <span>From shop ClayHouse</span>
  <input name="rating" value="4.675">
  <img src="https://img.example/il_340x270.1.jpg">
</div>
<div data-listing-id="2">
  <a href="https://market.example/listing/22">Plate</a>
  <h3></h3><h2>Plate</h2>
  <span class="currency-value">1,299.50</span>
  <p>Ad by Market Seller</p>
  <img data-src="https://img.example/2.jpg">
</div>
<div data-listing-id="3"><h3>No link</h3><span class="currency-value">5</span></div>
<div data-listing-id="4"><a class="listing-link" href="/listing/44">x</a><h3>No price</h3></div>
<div data-listing-id="5">
  <div data-listing-id="6">
    <a class="listing-link" href="/listing/66">n</a><h3>Inner</h3><span class="currency-value">7</span>
  </div>
</div>
</body></html>
"""


def test_product_cards(spark):
    rows = ex.product_cards(_pages(spark, {"https://market.example/c/x": CATEGORY_PAGE})).collect()
    cards = {r["pos"]: r for r in rows}
    assert sorted(cards) == [0, 1, 4, 5]
    first = cards[0]
    assert first["product_url"] == "https://market.example/listing/11/blue-mug"
    assert first["description"] == "Tea &Cups"
    assert first["price"] == "24.00"
    assert first["store_name"] == "ClayHouse"
    assert first["star_rating"] == pytest.approx(4.67)
    assert first["photo_url"] == "https://img.example/il_340x270.1.jpg"
    assert first["is_ad"] is False
    second = cards[1]
    assert second["product_url"] == "https://market.example/listing/22"
    assert second["description"] == "Plate"
    assert second["is_ad"] is True
    assert second["store_name"] is None and second["star_rating"] is None
    assert second["photo_url"] == "https://img.example/2.jpg"
    assert cards[4]["product_url"] == cards[5]["product_url"] == "https://market.example/listing/66"


def test_listing_sellers(spark):
    docs = {
        "https://market.example/listing/1": '<a href="https://market.example/shop/ClayHouse?ref=l">s</a>'
                                            '<a href="/shop/Other">o</a>',
        "https://market.example/listing/2": '<a href="/shop/">s</a>',
        "https://market.example/listing/3": '<script type="application/ld+json">'
                                            '{"@type": "Product", "brand": {"name": "BrandCo"}}</script>',
        "https://market.example/listing/4": "<p>nothing here</p>",
    }
    got = {r["product_url"]: r["store_name"] for r in ex.listing_sellers(_pages(spark, docs)).collect()}
    assert got == {
        "https://market.example/listing/1": "ClayHouse",
        "https://market.example/listing/2": "",
        "https://market.example/listing/3": "BrandCo",
        "https://market.example/listing/4": None,
    }


def test_structured_data_skips_bad_blocks(spark):
    doc = """
    <script type="application/ld+json"></script>
    <script type="application/ld+json">{ "broken": </script>
    <script type="application/ld+json">[{"aggregateRating": {"ratingValue": "3.0"}}]</script>
    <script type="application/ld+json">
      {"@type": "LocalBusiness", "additionalType": "Bike Shop", "aggregateRating": {"ratingValue": 0}}
    </script>
    <script type="application/ld+json">
      {"@type": "Store", "additionalType": ["Ignored"], "aggregateRating": {"ratingValue": "4.5"},
       "address": {"streetAddress": "1 Main St", "addressLocality": "", "addressRegion": "OR"}}
    </script>
    """
    row = ex.structured_data(_pages(spark, {"https://finder.example/biz/a": doc})).collect()[0]
    assert row["rating"] == pytest.approx(4.5)
    assert row["tags"] == ["Bike Shop"]
    assert row["address"] == "1 Main St, OR"
    assert row["brand"] is None


def test_shop_profiles(spark):
    docs = {
        "https://market.example/shop/ClayHouse": (
            '<p class="shop-location">Portland, Oregon</p><input name="rating" value="4.8">'
            '<img class="shop-icon" srcset="https://i.example/a.jpg 1x, https://i.example/b.jpg 2x" '
            'src="https://i.example/c.jpg">'),
        "https://market.example/shop/Bare": '<img class="shop-icon" src="https://i.example/d.jpg">',
    }
    got = {r["shop_name"]: r for r in ex.shop_profiles(_pages(spark, docs)).collect()}
    assert got["ClayHouse"]["location"] == "Portland, Oregon"
    assert got["ClayHouse"]["rating"] == pytest.approx(4.8)
    assert got["ClayHouse"]["icon_url"] == "https://i.example/b.jpg"
    assert got["Bare"]["location"] is None and got["Bare"]["rating"] is None
    assert got["Bare"]["icon_url"] == "https://i.example/d.jpg"


@pytest.mark.parametrize("text, card, detail", [
    ("Call (503) 555-0100 today", "(503) 555-0100", "(503) 555-0100"),
    ("Call 503 555 0100", "503 555 0100", "503 555 0100"),
    ("id 5035550100", "5035550100", None),
    ("order 123456789012", None, None),
])
def test_phone_patterns(spark, text, card, detail):
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(text,)], "t string").select(
        ex.find_phone(F.col("t"), False).alias("card"), ex.find_phone(F.col("t"), True).alias("detail")).first()
    assert (row["card"], row["detail"]) == (card, detail)


def test_odd_structured_data_is_skipped():
    # Made-up page source with values that no parser should stumble over.
    block = '<script type="application/ld+json">%s</script>'
    deep = "[" * 100_000 + "]" * 100_000
    page = hx.parse("<html>" + block % ('{"a": %s}' % deep) + block % '{"name": "ok"}' + "</html>")
    assert hx.json_ld_blocks(page) == [{"name": "ok"}]
    assert [hx._number(x) for x in ("+-5", "\u00b2", 10**400, "9" * 400, "4.5", " 3 ", 0, "0", None, True)] == [
        None, None, None, None, 4.5, 3.0, None, 0.0, None, None]


# Made-up search page: a short card, an address longer than most, and two links to one business.
SEARCH_PAGE = """
<ul><li><a href="/biz/">Home</a></li></ul><ul>
<li><a href="/biz/ash?osq=x"><img src="https://img.finder.example/1.jpg"></a><h3><a href="/biz/ash?osq=x">1. Ash</a></h3>
  <p><span class="tag-text">Tea</span></p><p>5 Elm St</p></li>
<li><h3><a href="/biz/birch">2. Birch &amp; Co < 5</a></h3><div aria-label="4.5 star rating"></div>
  <p>%s Alder</p><p>(503) 555-0100</p><p class="snippet">Call 999 555 0199 in Alder</p></li>
</ul>"""


def test_business_cards_end_where_another_business_begins():
    first, second = hx.business_cards(hx.parse(SEARCH_PAGE % ("Long Road " * 40)))
    assert (first["href"], first["names"], first["tags"], first["lines"]) == ("/biz/ash?osq=x", ["", "1. Ash"], "Tea", ["5 Elm St"])
    assert second["names"] == ["2. Birch & Co < 5"] and second["images"] == []
    assert second["lines"] == ["Long Road " * 40 + " Alder", "(503) 555-0100"]


def test_business_details_keep_all_tags_and_skip_reviews():
    # Made-up detail page.
    tags = "".join(f'<a href="/search?cflt=t{i}">Tag {i}</a>' for i in range(6))
    page = hx.business_details(hx.parse(
        f'<div class="review">Call 999 555 0199</div><p>{"far " * 30}503-555-0100</p><address>Open 5 Elm St</address>{tags}'
        '<a href="/redir?url=https%3A%2F%2Fa.example">a.example</a><a href="https://b.example">Website</a>'))
    assert page["category_links"] == [f"Tag {i}" for i in range(6)]
    assert page["address"] == "Open 5 Elm St" and page["website_link"] == "https://b.example"
    assert "503-555-0100" in " ".join(page["lines"]) and "999" not in " ".join(page["lines"])
