"""Reports over stored search and detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autolot.operators import extract
from autolot.plans.tables import table
from autolot.presets import INT_SPEC_COLUMNS, SPEC_LABELS


def _search(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "search_pages")


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "detail_pages")


def extract_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last page number read from each stored search page's pager."""
    return extract.extract_last_page(_search(spark, data_dir))


def page_frontier(spark: SparkSession, data_dir: str, limit: int = -1) -> DataFrame:
    """Search page URLs to fetch per section and day, up to the last page or ``limit``."""
    return extract.page_frontier(_search(spark, data_dir), limit=limit)


def extract_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing links of every card on each stored search page, in card order."""
    return extract.extract_links(_search(spark, data_dir))


def extract_card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine-readable card prices of each stored search page."""
    return extract.extract_prices(_search(spark, data_dir))


def extract_card_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing codes on the cards of each stored search page."""
    return extract.extract_ids(_search(spark, data_dir))


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot record per card of the stored search pages."""
    return extract.extract_snapshot(_search(spark, data_dir))


def cut_at_empty_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per section and day, the stored search pages before the first page without usable cards."""
    return extract.cut_at_empty_page(extract.page_cards(_search(spark, data_dir)))


def extract_spec_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec label/value pairs of each stored detail page."""
    return extract.extract_spec_pairs(_detail(spark, data_dir))


def extract_spec_pairs_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec label/value pairs of later fetches, whose pages write text as character references."""
    return extract.extract_spec_pairs(table(spark, data_dir, "detail_retries"))


def type_spec_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec values typed: integers for year, seats and doors."""
    return extract.type_spec_values(extract.extract_spec_pairs(_detail(spark, data_dir)))


def pivot_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 known spec labels of each detail page as listing columns."""
    return extract.pivot_specs(_detail(spark, data_dir))


def extract_brand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and model name from each detail page's breadcrumb."""
    return extract.extract_brand_model(_detail(spark, data_dir))


def extract_published_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish date text from each detail page's notes block."""
    return extract.extract_published_date(_detail(spark, data_dir))


def extract_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller address from each detail page's contact block."""
    return extract.extract_address(_detail(spark, data_dir))


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 16 detail fields of each stored detail page."""
    return extract.extract_details(_detail(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements for the page reports, written against the site template.

_CARDS = """list_concat(
    regexp_extract_all(html, '(?s)<li\\b[^>]*?\\sclass="car-item row1"[^>]*>(.*?)</li\\s*>', 1),
    regexp_extract_all(html, '(?s)<li\\b[^>]*?\\sclass="car-item row2"[^>]*>(.*?)</li\\s*>', 1))"""
_A_ATTRS = "regexp_extract(c, '(?s)^\\s*<a\\b([^>]*)>', 1)"
_HAS_HREF = f"regexp_matches({_A_ATTRS}, '(?:^|\\s)href=\"')"
_HREF = f"regexp_extract({_A_ATTRS}, '(?:^|\\s)href=\"([^\"]*)\"', 1)"
_B_ATTRS = ("regexp_extract(regexp_extract(c, '(?s)<div\\b[^>]*?\\sclass=\"cb3\"[^>]*>(.*?)</div\\s*>', 1), "
            "'(?s)<b\\b([^>]*)>', 1)")
_HAS_PRICE = f"regexp_matches({_B_ATTRS}, '(?:^|\\s)content=\"')"
_PRICE = f"TRY_CAST(regexp_extract({_B_ATTRS}, '(?:^|\\s)content=\"([^\"]*)\"', 1) AS BIGINT)"
_CB5 = "regexp_extract(c, '(?s)<div\\b[^>]*?\\sclass=\"cb5\"[^>]*>(.*?)</div\\s*>', 1)"
_HAS_CODE = f"regexp_matches({_CB5}, '(?s)<span\\b[^>]*?\\sclass=\"car_code\"[^>]*>')"
_CODE = f"regexp_extract({_CB5}, '(?s)<span\\b[^>]*?\\sclass=\"car_code\"[^>]*>([^<]*)</span', 1)"
_BASE = "'https://otocu.example.test/'"
_LINKS = f"list_transform(list_filter({_CARDS}, lambda c: {_HAS_HREF}), lambda c: {_BASE} || {_HREF})"
_PRICES = f"list_transform(list_filter({_CARDS}, lambda c: {_HAS_PRICE}), lambda c: {_PRICE})"
_CODES = f"list_transform(list_filter({_CARDS}, lambda c: {_HAS_CODE}), lambda c: {_CODE})"
_NAV = ("regexp_extract(regexp_extract(html, '(?s)<div\\b[^>]*?\\sid=\"s-list-car\"[^>]*>(.*)', 1), "
        "'(?s)<div\\b[^>]*>((?:\\s*<span\\b[^>]*>[^<]*</span\\s*>)+)\\s*</div\\s*>', 1)")
_SPAN8 = f"regexp_extract_all({_NAV}, '(?s)<span\\b([^>]*)>', 1)[8]"
_LAST = (f"TRY_CAST(NULLIF(regexp_replace(regexp_extract({_SPAN8}, '(?:^|\\s)url=\"([^\"]*)\"', 1), "
         "'[^0-9]', '', 'g'), '') AS INTEGER)")
_OK = "SELECT DISTINCT url, fetched_at, html FROM detail_pages WHERE http_status = 200"
_NAMES = ("regexp_extract_all(array_to_string(regexp_extract_all(html, "
          "'(?s)<span\\b[^>]*?\\sitemprop=\"name\"[^>]*>(.*?)</span\\s*>', 1), ''), "
          "'(?s)<strong\\b[^>]*>([^<]+)</strong\\s*>', 1)")
_NOTES_TEXT = ("trim(regexp_extract(regexp_extract(html, '(?s)<div\\b[^>]*?\\sclass=\"notes\"[^>]*>(.*?)</div\\s*>', 1), "
               "'^([^<]*)', 1))")
_ADDRESS_NODE = ("list_filter(string_split(regexp_replace(regexp_extract(html, "
                 "'(?s)<div\\b[^>]*?\\sclass=\"contact-txt\"[^>]*>(.*?)</div\\s*>', 1), "
                 "'(?s)<b>.*?</b>|<br>', chr(1), 'g'), chr(1)), lambda t: contains(t, 'Địa chỉ:'))[1]")
_TS = "CAST(fetched_at AS TIMESTAMP)"

REFERENCE_SQL = {
    "extract_card_links": f"SELECT url, crawl_date, page_no, {_TS} AS fetched_at, {_LINKS} AS links FROM search_pages",
    "extract_card_prices": f"SELECT url, crawl_date, page_no, {_TS} AS fetched_at, {_PRICES} AS prices FROM search_pages",
    "extract_card_ids": f"SELECT url, crawl_date, page_no, {_TS} AS fetched_at, {_CODES} AS codes FROM search_pages",
    "extract_last_page": f"SELECT url, crawl_date, page_no, {_TS} AS fetched_at, {_LAST} AS last_page FROM search_pages",
    "extract_snapshot": f"""SELECT crawl_date, section, page_no, {_CODE} AS id,
        CASE WHEN {_HAS_HREF} THEN {_BASE} || {_HREF} END AS href,
        CASE WHEN {_HAS_PRICE} THEN {_PRICE} END AS price, strftime(crawl_date, '%Y-%m-%d') AS updated_at
        FROM (SELECT crawl_date, section, page_no, unnest({_CARDS}) AS c
              FROM (SELECT DISTINCT ON (url, crawl_date) * FROM search_pages)) WHERE {_HAS_CODE}""",
    "page_frontier": f"""SELECT section, crawl_date, p AS page_no,
        'https://otocu.example.test' || section || '/page,' || p AS url
        FROM (SELECT section, crawl_date, coalesce(max({_LAST}), 1) AS n FROM search_pages WHERE page_no = 1
              GROUP BY section, crawl_date), range(1, n + 1) r(p)""",
    "cut_at_empty_page": f"""WITH pages AS (
            SELECT DISTINCT section, crawl_date, page_no, url,
                   len({_LINKS}) = 0 OR len({_PRICES}) = 0 OR len({_CODES}) = 0 AS empty FROM search_pages),
        cuts AS (SELECT section, crawl_date, min(CASE WHEN empty THEN page_no END) AS cut FROM pages
                 GROUP BY section, crawl_date)
        SELECT p.section, p.crawl_date, p.page_no, p.url FROM pages p JOIN cuts USING (section, crawl_date)
        WHERE cut IS NULL OR p.page_no < cut""",
    "extract_brand_model": f"""SELECT url, {_TS} AS fetched_at, {_NAMES}[1] AS brand, {_NAMES}[2] AS name_car
        FROM ({_OK})""",
    "extract_published_date": f"""SELECT url, {_TS} AS fetched_at,
        NULLIF(regexp_extract({_NOTES_TEXT}, '[0-9]+/[0-9]+/[0-9]+', 0), '') AS published_date FROM ({_OK})""",
    "extract_address": f"""SELECT url, {_TS} AS fetched_at,
        coalesce(replace(trim({_ADDRESS_NODE}), 'Địa chỉ: ', ''), '') AS address FROM ({_OK})""",
}

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_LABELS = ("list_transform(list_filter(regexp_extract_all(html, "
           "'(?s)<label\\b[^>]*?\\sfor=\"mail\"[^>]*>([^<]*)</label', 1), lambda x: x <> ''), "
           "lambda x: replace(" + _STRIP.format(x="x") + ", ':', ''))")
_VALUES = ("list_transform(list_filter(regexp_extract_all(html, "
           "'(?s)<span\\b[^>]*?\\sclass=\"inp\"[^>]*>([^<]*)</span', 1), lambda x: x <> ''), "
           "lambda x: " + _STRIP.format(x="x") + ")")
_PAIRS = f"""WITH l AS (SELECT url, fetched_at, {_LABELS} AS labels, {_VALUES} AS vals FROM ({_OK})),
    lab AS (SELECT url, fetched_at, unnest(labels) AS label, generate_subscripts(labels, 1) AS i FROM l),
    val AS (SELECT url, fetched_at, unnest(vals) AS value, generate_subscripts(vals, 1) AS i FROM l)
    SELECT lab.url, lab.fetched_at, label, arg_max(value, lab.i) AS value
    FROM lab JOIN val ON lab.url = val.url AND lab.fetched_at = val.fetched_at AND lab.i = val.i
    GROUP BY lab.url, lab.fetched_at, label"""
_INT_LABELS = [label for label, col in SPEC_LABELS if col in INT_SPEC_COLUMNS]
_TYPED = f"""SELECT url, fetched_at, label, value AS value_text,
    CASE WHEN label IN ({', '.join(repr(x) for x in _INT_LABELS)})
         THEN TRY_CAST(regexp_extract(replace(value, '.', ''), '[0-9]+', 0) AS BIGINT) END AS value_int
    FROM ({_PAIRS})"""
_PIVOT = ("SELECT p.url, p.fetched_at, " + ", ".join(
    f"max(CASE WHEN t.label = '{label}' THEN t.value_{'int' if col in INT_SPEC_COLUMNS else 'text'} END) AS {col}"
    for label, col in SPEC_LABELS)
    + f" FROM (SELECT DISTINCT url, fetched_at FROM ({_OK})) p LEFT JOIN ({_TYPED}) t"
    + " ON t.url = p.url AND t.fetched_at = p.fetched_at GROUP BY p.url, p.fetched_at")
_SPEC_COLS = ", ".join(col for _, col in SPEC_LABELS)

# All 16 detail fields of each successful page.
DETAILS_SQL = f"""SELECT s.url, CAST(s.fetched_at AS TIMESTAMP) AS fetched_at, b.brand, b.name_car,
    {', '.join('s.' + col for _, col in SPEC_LABELS)}, a.address, d.published_date
    FROM ({_PIVOT}) s
    JOIN (SELECT url, fetched_at, {_NAMES}[1] AS brand, {_NAMES}[2] AS name_car FROM ({_OK})) b
      ON b.url = s.url AND b.fetched_at = s.fetched_at
    JOIN (SELECT url, fetched_at, NULLIF(regexp_extract({_NOTES_TEXT}, '[0-9]+/[0-9]+/[0-9]+', 0), '') AS published_date
          FROM ({_OK})) d ON d.url = s.url AND d.fetched_at = s.fetched_at
    JOIN (SELECT url, fetched_at, coalesce(replace(trim({_ADDRESS_NODE}), 'Địa chỉ: ', ''), '') AS address
          FROM ({_OK})) a ON a.url = s.url AND a.fetched_at = s.fetched_at"""

REFERENCE_SQL.update({
    "extract_spec_pairs": f"SELECT url, CAST(fetched_at AS TIMESTAMP) AS fetched_at, label, value FROM ({_PAIRS})",
    "type_spec_values": f"""SELECT url, CAST(fetched_at AS TIMESTAMP) AS fetched_at, label, value_text, value_int
        FROM ({_TYPED})""",
    "pivot_specs": f"SELECT url, CAST(fetched_at AS TIMESTAMP) AS fetched_at, {_SPEC_COLS} FROM ({_PIVOT})",
    "extract_details": DETAILS_SQL,
})

# Snapshot rows of the pages before each section-day's first empty page.
CUT_SNAPSHOT_SQL = f"""SELECT s.crawl_date, s.id, s.href, s.price, s.updated_at FROM (
    SELECT url, crawl_date, {_CODE} AS id, CASE WHEN {_HAS_HREF} THEN {_BASE} || {_HREF} END AS href,
           CASE WHEN {_HAS_PRICE} THEN {_PRICE} END AS price, strftime(crawl_date, '%Y-%m-%d') AS updated_at
    FROM (SELECT url, crawl_date, unnest({_CARDS}) AS c FROM (SELECT DISTINCT ON (url, crawl_date) * FROM search_pages))
    WHERE {_HAS_CODE}) s
    WHERE EXISTS (SELECT 1 FROM ({REFERENCE_SQL['cut_at_empty_page']}) k WHERE k.url = s.url AND k.crawl_date = s.crawl_date)"""
