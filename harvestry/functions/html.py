"""Locating raw fields in stored HTML.

Spark has no HTML reader (``xpath`` rejects ordinary HTML), so each page is parsed
once inside an Arrow-batched Python task with the standard library's
``html.parser``. The functions here only *locate* strings (texts, attributes, JSON
blocks); cleaning, JSON typing and the screening rules run afterwards as Spark
expressions.

Text conventions: an element's text is its text nodes (entities decoded), each
stripped, empty ones dropped, joined with no separator; ``sep=" "`` joins with a
space. Script and style contents are never part of element text.
"""

from __future__ import annotations

import json
import math
import re
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.stack[-1]
        parent.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # A bare "<" makes the parser report one text in several pieces.
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        pass  # keep whatever was built before the markup broke
    return builder.root


def elements(node: Node):
    """Descendant elements in document order."""
    stack = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while stack:
        n = stack.pop()
        yield n
        stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))


def find_all(node: Node, tag: str | None = None, pred=None):
    for n in elements(node):
        if (tag is None or n.tag == tag) and (pred is None or pred(n)):
            yield n


def find(node: Node, tag: str | None = None, pred=None):
    return next(find_all(node, tag, pred), None)


def text_nodes(node: Node):
    """Raw text nodes in document order, skipping script and style contents."""
    stack = [node]
    out = []
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            out.append(n)
        elif n.tag not in RAW_TEXT_TAGS:
            stack.extend(reversed(n.children))
    return out


def text(node: Node, sep: str = "") -> str:
    return sep.join(s.strip() for s in text_nodes(node) if s.strip())


# ------------------------------------------------------------------ JSON-LD

def json_ld_blocks(root: Node) -> list[dict]:
    """Parsed JSON-LD objects in document order; empty, malformed and array blocks skipped."""
    out = []
    for s in find_all(root, "script", lambda n: (n.get("type") or "").strip().lower() == "application/ld+json"):
        body = "".join(c for c in s.children if isinstance(c, str)).strip()
        if not body:
            continue
        try:
            value = json.loads(body)
        except (ValueError, RecursionError):
            continue
        if isinstance(value, dict):
            out.append(value)
    return out


def _number(value) -> float | None:
    """A finite number other than a numeric 0, given as such or as plain decimal text."""
    if isinstance(value, bool) or not isinstance(value, (int, float, str)) or not value:
        return None
    if isinstance(value, str) and not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*", value):
        return None
    try:
        number = float(value)
    except OverflowError:
        return None
    if math.isfinite(number):
        return number
    return None


def structured_fields(blocks: list[dict]) -> dict:
    """First usable address, rating, tags and brand, each from the first block that yields it."""
    found = {"address": None, "rating": None, "tags": None, "brand": None}
    for b in blocks:
        if found["rating"] is None:
            agg = b.get("aggregateRating")
            if isinstance(agg, dict):
                found["rating"] = _number(agg.get("ratingValue"))
        if found["tags"] is None and b.get("@type") == "LocalBusiness":
            kinds = b.get("additionalType")
            if isinstance(kinds, str) and kinds:
                found["tags"] = [kinds]
            elif isinstance(kinds, list):
                tags = [k for k in kinds if isinstance(k, str)]
                if tags:
                    found["tags"] = tags
        if found["address"] is None:
            addr = b.get("address")
            if isinstance(addr, dict):
                parts = [addr.get(k) for k in ("streetAddress", "addressLocality", "addressRegion")]
                parts = [p.strip() for p in parts if isinstance(p, str) and p.strip()]
                if parts:
                    found["address"] = ", ".join(parts)
        if found["brand"] is None:
            brand = b.get("brand")
            if isinstance(brand, dict) and isinstance(brand.get("name"), str) and brand["name"]:
                found["brand"] = brand["name"]
    return found


# -------------------------------------------------------------- page kinds

def _has_class(name):
    return lambda n: name in n.classes()


def product_cards(root: Node) -> list[dict]:
    """Every ``div`` with a listing-id attribute (nested included), raw fields, document order."""
    out = []
    for card in find_all(root, "div", lambda n: "data-listing-id" in n.attrs):
        link = find(card, "a", _has_class("listing-link")) or find(
            card, "a", lambda n: "/listing/" in (n.get("href") or ""))
        h3 = find(card, "h3")
        title = text(h3) if h3 is not None else ""
        if not title:
            h2 = find(card, "h2")
            title = text(h2) if h2 is not None else ""
        price = find(card, "span", _has_class("currency-value"))
        seller = None
        for span in find_all(card, "span"):
            t = text(span)
            if t.startswith("From shop "):
                seller = t[len("From shop "):]
                break
        rating = find(card, "input", lambda n: n.get("name") == "rating")
        img = find(card, "img")
        photo = None
        if img is not None:
            photo = img.get("src") or img.get("data-src") or None
        out.append({
            "href": link.get("href") if link is not None else None,
            "title": title,
            "price": text(price) if price is not None else None,
            "seller": seller,
            "rating_raw": rating.get("value") if rating is not None else None,
            "photo": photo,
            "card_text": text(card),
        })
    return out


def listing_seller(root: Node, blocks: list[dict]) -> str | None:
    """Seller from the first shop link (segment after /shop/, even empty), else the JSON-LD brand."""
    a = find(root, "a", lambda n: "/shop/" in (n.get("href") or ""))
    if a is not None:
        rest = a.get("href").split("/shop/", 1)[1]
        for stop in ("/", "?"):
            rest = rest.split(stop, 1)[0]
        return rest
    return structured_fields(blocks)["brand"]


def shop_profile(root: Node) -> dict:
    loc = find(root, "p", _has_class("shop-location"))
    rating = find(root, "input", lambda n: n.get("name") == "rating")
    icon = find(root, "img", _has_class("shop-icon"))
    return {
        "location": text(loc) if loc is not None else None,
        "rating_raw": rating.get("value") if rating is not None else None,
        "icon_srcset": icon.get("srcset") if icon is not None else None,
        "icon_src": icon.get("src") if icon is not None else None,
    }


BUSINESS_LINK = re.compile(r"/biz/([^?#]+)")
CATEGORY_LINK = re.compile(r"/search\?(.*&)?cflt=")


def business_cards(root: Node) -> list[dict]:
    """The cards of a search page, each once, in document order.

    A card is the largest element whose business links all lead to the same business. Its
    ``lines`` are the plain paragraphs, that is neither tags nor a review snippet.
    """
    nodes = list(elements(root))
    linked: dict[Node, set] = {node: set() for node in (root, *nodes)}
    for node in reversed(nodes):  # children come before their parents
        target = BUSINESS_LINK.match(node.get("href") or "") if node.tag == "a" else None
        if target:
            linked[node].add(target[1])
        linked[node.parent] |= linked[node]
    cards = []
    for card in nodes:
        if len(linked[card]) != 1 or (card.parent is not root and len(linked[card.parent]) == 1):
            continue
        inside = [card, *elements(card)]
        links = [n for n in inside if n.tag == "a" and BUSINESS_LINK.match(n.get("href") or "")]
        tags = [n for n in inside if "tag-text" in n.classes()]
        cards.append({
            "href": links[0].get("href"),
            "names": [text(link) for link in links],
            "labels": [n.get("aria-label") for n in inside if n.get("aria-label")],
            "tags": ", ".join(filter(None, map(text, tags))),
            "lines": [text(n, " ") for n in inside
                      if n.tag == "p" and not n.classes() and not any(tag.parent is n for tag in tags)],
            "images": [n.get("src") for n in inside if n.tag == "img" and n.get("src")],
        })
    return cards


def business_details(root: Node) -> dict:
    """What a detail page says about its business outside of the reviews, as raw strings."""
    found = {"phone_link": None, "website_link": None, "address": None, "image": None,
             "redirects": [], "category_links": [], "lines": []}
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            found["lines"].append(node.strip())
            continue
        if node.tag in RAW_TEXT_TAGS or "review" in node.classes():
            continue
        stack.extend(reversed(node.children))
        if node.tag == "address" and found["address"] is None:
            found["address"] = text(node, " ")
        elif node.tag == "meta" and node.get("property") == "og:image" and found["image"] is None:
            found["image"] = node.get("content")
        elif node.tag == "a" and node.get("href"):
            href, label = node.get("href"), text(node)
            if href.startswith("tel:"):
                found["phone_link"] = found["phone_link"] or label
            elif "/redir?" in href:
                found["redirects"].append({"href": href, "text": label})
            elif CATEGORY_LINK.search(href):
                found["category_links"].append(label)
            elif label.lower() == "website":
                found["website_link"] = found["website_link"] or href
    return found


def paragraphs(root: Node) -> list[str]:
    """Text of every ``p`` element (nodes joined with a space), document order."""
    return [text(p, " ") for p in find_all(root, "p")]


def anchors(root: Node, prefix: str) -> list[dict]:
    return [{"href": a.get("href"), "text": text(a)}
            for a in find_all(root, "a", lambda n: (n.get("href") or "").startswith(prefix))]


def spans_with_class(root: Node, name: str) -> list[str]:
    return [text(s) for s in find_all(root, "span", _has_class(name))]
