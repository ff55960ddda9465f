"""Extraction jobs over a table of stored pages.

Pages follow one site template, so fields are located with regular
expressions and array functions that run inside Spark's generated code;
no per-row Python parser is involved.  Every page is read with one
projection, and the HTML column is dropped before anything shuffles:
copies of a page are removed after extraction, on the small rows.

Conventions of the template: class tests are exact attribute matches,
and "text" means the element's direct text nodes (children removed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot import presets
from autolot.functions.html import all_matches, attribute_of, bind, children, content_by_id, direct_text, element, first_match, inner_html, of_kind, text_nodes
from autolot.functions.text import first_digit_run, strip

CARD_CLASSES = ("car-item row1", "car-item row2")


# ---------------------------------------------------------------- search pages

def card_fragments(html: Column, classes: Sequence[str] = CARD_CLASSES) -> Column:
    """Inner HTML of every card: all cards of the first class in page order, then the next class."""
    return F.concat(*[all_matches(html, element("li", "class", c)) for c in classes])


def _first_child(whole: Column, tag: str, class_name: str | None = None) -> Column:
    return F.get(children(inner_html(whole), tag, class_name), 0)


def card_fields(card: Column) -> Column:
    """Link, price attribute and code text of one card (NULL where absent)."""
    def fields(link: Column) -> Column:
        def parts(divs: Column) -> Column:
            code = _first_child(F.get(of_kind(divs, "div", "cb5"), 0), "span", "car_code")
            return F.struct(
                attribute_of(link, "href").alias("link"),
                attribute_of(_first_child(F.get(of_kind(divs, "div", "cb3"), 0), "b"), "content").alias("price_attr"),
                bind(code, lambda x: F.when(x.isNotNull(), direct_text(inner_html(x)))).alias("code"),
            )

        return bind(children(inner_html(link), "div"), parts)

    return bind(F.get(children(card, "a"), 0), fields)


def page_cards(pages: DataFrame, keep: Sequence[str] = ("url", "crawl_date", "section", "page_no", "fetched_at"),
               classes: Sequence[str] = CARD_CLASSES) -> DataFrame:
    """One row per page with its cards as an array of (link, price_attr, code); HTML dropped."""
    cards = F.transform(card_fragments(F.col("html"), classes), card_fields)
    return pages.select(*keep, cards.alias("cards"), extract_last_page_col(F.col("html")).alias("last_page"))


def _absolute(link: Column, base_url: str) -> Column:
    return F.concat(F.lit(base_url.rstrip("/") + "/"), link)


def card_links(cards: Column, base_url: str = presets.SITE_BASE_URL) -> Column:
    links = F.filter(F.transform(cards, lambda c: c["link"]), lambda x: x.isNotNull())
    return F.transform(links, lambda x: _absolute(x, base_url))


def card_prices(cards: Column) -> Column:
    attrs = F.filter(F.transform(cards, lambda c: c["price_attr"]), lambda x: x.isNotNull())
    return F.transform(attrs, lambda x: x.try_cast("bigint"))


def card_codes(cards: Column) -> Column:
    return F.filter(F.transform(cards, lambda c: c["code"]), lambda x: x.isNotNull())


def extract_links(pages: DataFrame, base_url: str = presets.SITE_BASE_URL,
                  keep: Sequence[str] = ("url", "crawl_date", "page_no", "fetched_at")) -> DataFrame:
    """Card links of each page, row1 cards before row2 cards, prefixed with the base URL."""
    cards = F.transform(card_fragments(F.col("html")), card_fields)
    return pages.select(*keep, card_links(cards, base_url).alias("links"))


def extract_prices(pages: DataFrame, keep: Sequence[str] = ("url", "crawl_date", "page_no", "fetched_at")) -> DataFrame:
    """Card prices from the machine-readable attribute, in card order."""
    cards = F.transform(card_fragments(F.col("html")), card_fields)
    return pages.select(*keep, card_prices(cards).alias("prices"))


def extract_ids(pages: DataFrame, keep: Sequence[str] = ("url", "crawl_date", "page_no", "fetched_at")) -> DataFrame:
    """Card code texts, unchanged, in card order."""
    cards = F.transform(card_fragments(F.col("html")), card_fields)
    return pages.select(*keep, card_codes(cards).alias("codes"))


def extract_last_page_col(html: Column) -> Column:
    """The pager's page count: all digits of its 8th span's ``url``, as an int.

    The span is found by its path from the ``s-list-car`` element: a div, its second
    div, that one's second div, a div.  NULL when one of them, the attribute or any
    digit is missing.
    """
    def second(div: Column) -> Column:
        return F.get(children(inner_html(div), "div"), 1)

    block = content_by_id(html, "s-list-car")
    rows = F.flatten(F.transform(children(block, "div"), lambda div: F.coalesce(children(inner_html(second(second(div))), "div"), F.array().cast("array<string>"))))
    spans = F.filter(F.transform(rows, lambda row: F.get(children(inner_html(row), "span"), 7)), lambda span: span.isNotNull())
    return F.regexp_replace(attribute_of(F.get(spans, 0), "url"), r"[^0-9]", "").try_cast("int")


def extract_last_page(pages: DataFrame, keep: Sequence[str] = ("url", "crawl_date", "page_no", "fetched_at")) -> DataFrame:
    """Last page number of each stored search page (NULL without a pager)."""
    return pages.select(*keep, extract_last_page_col(F.col("html")).alias("last_page"))


def page_frontier(pages: DataFrame, base_url: str = presets.SITE_BASE_URL,
                  marker: str = presets.PAGE_MARKER, limit: int = -1,
                  by: Sequence[str] = ("section", "crawl_date")) -> DataFrame:
    """Search URLs to fetch per (section, day): pages 1 .. last page, capped by ``limit``.

    The last page is read from page 1 (any copy); NULL counts as 1, and
    ``limit=-1`` means no cap.  Groups without a page 1 give no rows.
    """
    first = (pages.filter(F.col("page_no") == 1)
             .select(*by, extract_last_page_col(F.col("html")).alias("last_page"))
             .groupBy(*by).agg(F.max("last_page").alias("last_page")))
    n = F.coalesce(F.col("last_page"), F.lit(1))
    if limit != -1:
        n = F.least(n, F.lit(limit))
    seq = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    out = first.select(*by, F.explode(seq).alias("page_no"))
    return out.select(*by, "page_no",
                      F.concat(F.lit(base_url.rstrip("/")), F.col("section"), F.lit(marker),
                               F.col("page_no").cast("string")).alias("url"))


def cut_at_empty_page(cards: DataFrame, by: Sequence[str] = ("section", "crawl_date")) -> DataFrame:
    """Pages before the first page with no links, prices or codes, per (section, day).

    ``cards`` is the output of ``page_cards``.  Copies of a page (same url
    and day) count once.  The per-group cut is a small aggregate joined
    back on the group keys.
    """
    c = F.col("cards")
    empty = (F.size(card_links(c)) == 0) | (F.size(card_prices(c)) == 0) | (F.size(card_codes(c)) == 0)
    flags = cards.select(*by, "page_no", "url", empty.alias("_empty")).dropDuplicates(["url", "crawl_date"])
    cuts = flags.groupBy(*by).agg(F.min(F.when(F.col("_empty"), F.col("page_no"))).alias("_cut"))
    kept = flags.join(cuts, list(by)).filter(F.col("_cut").isNull() | (F.col("page_no") < F.col("_cut")))
    return kept.select(*by, "page_no", "url")


def cards_to_snapshot(cards: DataFrame, base_url: str = presets.SITE_BASE_URL) -> DataFrame:
    """One snapshot row per card of ``page_cards`` output: code, link, price, crawl day.

    Copies of a page count once; each card is read on its own, so a
    missing link or price is NULL for that card only.  Cards without a
    code are dropped.
    """
    pages = cards.dropDuplicates(["url", "crawl_date"])
    one = pages.select("crawl_date", "section", "page_no", F.explode("cards").alias("c"))
    return one.filter(F.col("c.code").isNotNull()).select(
        "crawl_date", "section", "page_no",
        F.col("c.code").alias("id"),
        F.when(F.col("c.link").isNotNull(), _absolute(F.col("c.link"), base_url)).alias("href"),
        F.col("c.price_attr").try_cast("bigint").alias("price"),
        F.date_format("crawl_date", "yyyy-MM-dd").alias("updated_at"),
    )


def extract_snapshot(pages: DataFrame, base_url: str = presets.SITE_BASE_URL) -> DataFrame:
    """Stored search pages to snapshot rows, one per card."""
    return cards_to_snapshot(page_cards(pages), base_url)


# ---------------------------------------------------------------- detail pages

def _strip_colons(label: Column) -> Column:
    return F.replace(strip(label), F.lit(":"), F.lit(""))


def _direct_texts(html: Column, pattern: str) -> Column:
    """Direct text of each matching element that has any."""
    return F.filter(F.transform(all_matches(html, pattern), direct_text), lambda text: text != "")


def spec_labels(html: Column) -> Column:
    """Direct text of each ``label for="mail"``, stripped and without colons."""
    return F.transform(_direct_texts(html, element("label", "for", "mail")), _strip_colons)


def spec_values(html: Column) -> Column:
    """Direct text of each ``span class="inp"``, stripped; an empty span adds nothing."""
    return F.transform(_direct_texts(html, element("span", "class", "inp")), strip)


def with_spec_pairs(pages: DataFrame, html: str = "html", out: str = "pairs") -> DataFrame:
    """Add (label, value) pairs by position; the shorter list bounds them; a repeated label keeps its last value.

    The label and value lists are computed once per page in their own
    projection; the pairing then refers to them as columns, so the page
    is not scanned again inside the array lambdas.
    """
    lists = pages.withColumns({"_labels": spec_labels(F.col(html)), "_values": spec_values(F.col(html))})
    zipped = lists.withColumn("_n", F.least(F.size("_labels"), F.size("_values"))).withColumn(
        "_zipped", F.slice(F.arrays_zip(F.col("_labels").alias("label"), F.col("_values").alias("value")), 1, F.col("_n")))
    def later(i: Column) -> Column:
        return F.slice(F.col("_zipped"), i + 2, F.greatest(F.col("_n") - i - 1, F.lit(0)))

    kept = F.filter(F.col("_zipped"), lambda p, i: ~F.exists(later(i), lambda q: q["label"] == p["label"]))
    return zipped.withColumn(out, kept).drop("_labels", "_values", "_n", "_zipped")


def spec_value(pairs: Column, label: str) -> Column:
    """The value paired with ``label``, or NULL."""
    return F.get(F.filter(pairs, lambda p: p["label"] == label), 0)["value"]


def spec_int(value: Column) -> Column:
    """Integer spec text: dots removed, then the first digit run."""
    return first_digit_run(F.replace(value, F.lit("."), F.lit("")))


def breadcrumb_names(html: Column) -> Column:
    """Direct text of each ``strong`` child of a ``span itemprop="name"``, in page order."""
    spans = all_matches(html, element("span", "itemprop", "name"))
    strongs = F.flatten(F.transform(spans, lambda span: children(span, "strong")))
    return F.filter(F.transform(strongs, lambda strong: direct_text(inner_html(strong))), lambda text: text != "")


def published_date_text(html: Column) -> Column:
    """First d/m/y run in the first text node of the first ``div class="notes"``; NULL if none."""
    notes = first_match(html, element("div", "class", "notes"))
    first_text = strip(F.get(text_nodes(notes), 0))
    return F.regexp_substr(first_text, F.lit("[0-9]+/[0-9]+/[0-9]+"))


def address_text(html: Column, marker: str = presets.ADDRESS_MARKER) -> Column:
    """First contact-block text node holding the marker, stripped, marker text removed; '' if none."""
    blocks = all_matches(html, element("div", "class", "contact-txt"))
    nodes = F.flatten(F.transform(blocks, text_nodes))
    hit = F.get(F.filter(nodes, lambda t: F.contains(t, F.lit(marker))), 0)
    return F.coalesce(F.replace(strip(hit), F.lit(marker + " "), F.lit("")), F.lit(""))


def ok_pages(pages: DataFrame, status: int = 200) -> DataFrame:
    return pages.filter(F.col("http_status") == status)


def extract_spec_pairs(pages: DataFrame) -> DataFrame:
    """One row per successful page and distinct spec label, with its value."""
    pairs = with_spec_pairs(ok_pages(pages).select("url", "fetched_at", "html")).select("url", "fetched_at", "pairs")
    one = pairs.dropDuplicates(["url", "fetched_at"]).select("url", "fetched_at", F.explode("pairs").alias("p"))
    return one.select("url", "fetched_at", F.col("p.label").alias("label"), F.col("p.value").alias("value"))


def type_spec_values(pairs: DataFrame, int_labels: Sequence[str] | None = None) -> DataFrame:
    """Typed spec values: integers for the integer labels, stripped text for all."""
    if int_labels is None:
        cols = dict((col, label) for label, col in presets.SPEC_LABELS)
        int_labels = [cols[c] for c in presets.INT_SPEC_COLUMNS]
    return pairs.select(
        "url", "fetched_at", "label",
        strip(F.col("value")).alias("value_text"),
        F.when(F.col("label").isin(list(int_labels)), spec_int(F.col("value"))).alias("value_int"),
    )


def spec_columns(pairs: Column, mapping: Sequence[tuple[str, str]] = presets.SPEC_LABELS,
                 int_columns: Sequence[str] = presets.INT_SPEC_COLUMNS) -> list[Column]:
    """The 12 spec columns looked up in a page's pairs; unknown labels are ignored."""
    out = []
    for label, col in mapping:
        v = spec_value(pairs, label)
        out.append((spec_int(v) if col in int_columns else strip(v)).alias(col))
    return out


def pivot_specs(pages: DataFrame) -> DataFrame:
    """The spec columns of each successful page (no shuffle beyond removing copies)."""
    p = with_spec_pairs(ok_pages(pages).select("url", "fetched_at", "html"))
    return p.select("url", "fetched_at", *spec_columns(F.col("pairs"))).dropDuplicates(["url", "fetched_at"])


def extract_brand_model(pages: DataFrame) -> DataFrame:
    """Brand and model name from the breadcrumb of each successful page."""
    names = breadcrumb_names(F.col("html"))
    out = ok_pages(pages).select("url", "fetched_at", F.get(names, 0).alias("brand"), F.get(names, 1).alias("name_car"))
    return out.dropDuplicates(["url", "fetched_at"])


def extract_published_date(pages: DataFrame) -> DataFrame:
    """Publish date text from the notes block of each successful page."""
    out = ok_pages(pages).select("url", "fetched_at", published_date_text(F.col("html")).alias("published_date"))
    return out.dropDuplicates(["url", "fetched_at"])


def extract_address(pages: DataFrame, marker: str = presets.ADDRESS_MARKER) -> DataFrame:
    """Seller address from the contact block of each successful page ('' when unmarked)."""
    out = ok_pages(pages).select("url", "fetched_at", address_text(F.col("html"), marker).alias("address"))
    return out.dropDuplicates(["url", "fetched_at"])


DETAIL_OUTPUT = (
    "url", "fetched_at", "brand", "name_car", "year", "status", "kilometers", "origin", "type_car",
    "gear", "engine", "color", "interior_color", "seats", "doors", "transmission", "address",
    "published_date",
)


def extract_details(pages: DataFrame, marker: str = presets.ADDRESS_MARKER) -> DataFrame:
    """All 16 detail fields of each successful page, in one projection."""
    ok = with_spec_pairs(ok_pages(pages).select("url", "fetched_at", "html"), out="_pairs").select(
        "url", "fetched_at", "_pairs",
        breadcrumb_names(F.col("html")).alias("_names"),
        published_date_text(F.col("html")).alias("published_date"),
        address_text(F.col("html"), marker).alias("address"),
    )
    out = ok.select(
        "url", "fetched_at",
        F.get(F.col("_names"), 0).alias("brand"), F.get(F.col("_names"), 1).alias("name_car"),
        *spec_columns(F.col("_pairs")), "address", "published_date",
    )
    return out.select(*DETAIL_OUTPUT).dropDuplicates(["url", "fetched_at"])


def latest_detail_per_key(links: DataFrame, details: DataFrame, key: str = "id", href: str = "href",
                          fields: Sequence[str] = DETAIL_OUTPUT[2:], before: str | None = None) -> DataFrame:
    """For each key, the detail row of the latest fetch of any of its links (ties: smallest url).

    ``links`` holds (key, href) pairs, and with ``before`` a column of that name:
    the time from which on fetches don't count for the pair.  The choice is a ``min``
    over an ordering struct, so it is aggregated partially on the map side.
    """
    pairs = links.select(key, href, *([before] if before else [])).filter(F.col(href).isNotNull()).distinct()
    j = pairs.join(details, pairs[href] == details["url"])
    if before:
        j = j.filter(details["fetched_at"] < pairs[before])
    order = F.struct((-F.unix_micros(F.col("fetched_at"))).alias("_f"), F.col("url").alias("_u"),
                     F.struct(*[F.col(f) for f in fields]).alias("_row"))
    best = j.groupBy(key).agg(F.min(order).alias("_b"))
    return best.select(key, *[F.col(f"_b._row.{f}").alias(f) for f in fields])
