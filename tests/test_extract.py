"""Extraction from stored pages.

All page markup here is made up for the tests, shaped like the site's
template.
"""

from __future__ import annotations

import datetime as dt

from autolot.operators import extract

BASE = "https://otocu.example.test"


def card(row, link="xe-1", price="520000000", code="Mã: 42"):
    a = f'<a href="{link}" title="t">' if link is not None else '<a title="t">'
    b = f'<b itemprop="price" content="{price}">520 Triệu</b>' if price is not None else "<b>520 Triệu</b>"
    c = f'<span class="car_code">{code}</span>' if code is not None else ""
    return (f'<li class="car-item {row}">{a}\n  <div class="cb3">{b}</div>\n'
            f'  <div class="cb5">{c}<span class="ddate">20/03</span></div>\n</a></li>')


def pager(last=None):
    spans = "".join(f"<span>{i}</span>" for i in range(1, 7)) + '<span url="x/page,2">next</span>'
    if last is not None:
        spans += f'<span url="{BASE}/khu/page,{last}">last</span>'
    return ('<div id="s-list-car"><div><div class="title">t</div><div><div class="filter"></div><div>'
            f'<div class="navpage">{spans}</div></div></div></div></div>')


def search_page(spark, cards, last=None, page_no=1, day=dt.date(2024, 3, 20)):
    html = "<html><body><ul>" + "".join(cards) + "</ul>" + pager(last) + "</body></html>"
    return spark.createDataFrame(
        [(day, "/khu", page_no, f"{BASE}/khu/page,{page_no}", dt.datetime(2024, 3, 20), html)],
        "crawl_date date, section string, page_no int, url string, fetched_at timestamp, html string")


def test_row1_cards_come_before_row2_cards(spark):
    pages = search_page(spark, [card("row2", link="b"), card("row1", link="a1"), card("row1", link="a2")])
    assert extract.extract_links(pages).first()["links"] == [f"{BASE}/a1", f"{BASE}/a2", f"{BASE}/b"]


def test_missing_price_only_nulls_that_card(spark):
    pages = search_page(spark, [card("row1", code="Mã: 1", price="1"), card("row1", code="Mã: 2", price=None),
                                card("row1", code="Mã: 3", price="3")])
    rows = extract.extract_snapshot(pages).collect()
    assert [(r["id"], r["price"]) for r in rows] == [("Mã: 1", 1), ("Mã: 2", None), ("Mã: 3", 3)]
    assert extract.extract_prices(pages).first()["prices"] == [1, 3]
    assert rows[0]["updated_at"] == "2024-03-20"


def test_card_without_code_or_link(spark):
    pages = search_page(spark, [card("row1", code=None), card("row1", link=None, code="Mã: 9")])
    rows = extract.extract_snapshot(pages).collect()
    assert [(r["id"], r["href"]) for r in rows] == [("Mã: 9", None)]
    assert extract.extract_ids(pages).first()["codes"] == ["Mã: 9"]


def test_last_page_from_the_eighth_span(spark):
    assert extract.extract_last_page(search_page(spark, [], last=57)).first()["last_page"] == 57
    assert extract.extract_last_page(search_page(spark, [], last=None)).first()["last_page"] is None


def test_frontier_counts_missing_last_page_as_one_and_respects_limit(spark):
    pages = search_page(spark, [card("row1")], last=5)
    assert [r["page_no"] for r in extract.page_frontier(pages).collect()] == [1, 2, 3, 4, 5]
    assert [r["page_no"] for r in extract.page_frontier(pages, limit=2).collect()] == [1, 2]
    nopager = search_page(spark, [card("row1")], last=None)
    assert [r["url"] for r in extract.page_frontier(nopager).collect()] == [f"{BASE}/khu/page,1"]


def test_cut_at_first_empty_page(spark):
    p1 = search_page(spark, [card("row1")], page_no=1)
    p2 = search_page(spark, [card("row1", price=None)], page_no=2)
    p3 = search_page(spark, [card("row1")], page_no=3)
    pages = p1.unionByName(p2).unionByName(p3).unionByName(p1)
    kept = extract.cut_at_empty_page(extract.page_cards(pages)).collect()
    assert [r["page_no"] for r in kept] == [1]


def detail_page(spark, specs, notes=" Đăng ngày 5/03/2024 <span>Mã: 1</span>",
                contact="<b>Salon</b><br> Địa chỉ: Số 9, Cầu Giấy <br> Liên hệ <br>", status=200):
    rows = "".join(f'<div class="row"><label for="mail">{lab}:</label><span class="inp">{val}</span></div>\n'
                   for lab, val in specs)
    html = ('<html><body><div class="breadcrumb"><span itemprop="name"><strong>Brand2</strong></span> &rsaquo; '
            '<span itemprop="name"><strong>Model10</strong></span></div>'
            f'<div class="notes">{notes}</div><div class="box_car_detail">\n{rows}</div>'
            f'<div class="contact-box"><div class="contact-txt">{contact}</div></div></body></html>')
    return spark.createDataFrame([(f"{BASE}/xe-1", dt.datetime(2024, 3, 21), status, html)],
                                 "url string, fetched_at timestamp, http_status int, html string")


def test_details_with_typed_specs_repeats_and_gaps(spark):
    specs = [("Năm sản xuất", " 2.019 "), ("Số chỗ ngồi", " 5 chỗ "), ("Số cửa", " - "), ("Hộp số", ""),
             ("Màu ngoại thất", " Đỏ "), ("Màu ngoại thất", " Xanh "), ("Nhãn lạ", " x ")]
    d = extract.extract_details(detail_page(spark, specs)).first()
    assert (d["year"], d["seats"], d["doors"]) == (2019, 5, None)
    assert (d["brand"], d["name_car"]) == ("Brand2", "Model10")
    assert d["published_date"] == "5/03/2024"
    assert d["address"] == "Số 9, Cầu Giấy"


def test_empty_span_shifts_values_to_earlier_labels(spark):
    specs = [("Hộp số", ""), ("Động cơ", " V6 ")]
    pairs = {r["label"]: r["value"] for r in extract.extract_spec_pairs(detail_page(spark, specs)).collect()}
    assert pairs == {"Hộp số": "V6"}


def test_repeated_label_keeps_last_value(spark):
    specs = [("Màu ngoại thất", " Đỏ "), ("Màu ngoại thất", " Xanh ")]
    pairs = extract.extract_spec_pairs(detail_page(spark, specs)).collect()
    assert [(r["label"], r["value"]) for r in pairs] == [("Màu ngoại thất", "Xanh")]


def test_no_marker_gives_empty_address_and_no_date(spark):
    page = detail_page(spark, [], notes="<span>x</span>", contact="<b>A</b><br> Khu vực: Hà Nội <br>")
    d = extract.extract_details(page).first()
    assert d["address"] == "" and d["published_date"] is None


def test_failed_fetch_gives_no_row(spark):
    assert extract.extract_details(detail_page(spark, [], status=503)).count() == 0
