"""Elements within others of their name, direct children and character references.

The pages are made up for the tests.
"""

from __future__ import annotations

import html

import pytest
from pyspark.sql import functions as F

from autolot.functions.text import decode_entities
from autolot.operators import extract


def value(spark, page, column):
    return spark.createDataFrame([(page,)], "html string").select(column(F.col("html"))).first()[0]


def test_direct_children_of_a_card(spark):
    cards = [
        '<div class="badge"><a href="no">x</a></div><a title="t" href="yes"><div class="cb3"><div>old</div><b content="7">7</b></div>'
        '<div class="cb5"><div></div><span class="car_code">M: <i>x</i>1</span></div></a>',
        '<a href="b"><div class="box"><div class="cb3"><b content="1"></b></div></div></a>',
        '<p>no link</p><div class="cb3"><b content="2"></b></div>',
    ]
    page = "".join(f'<li class="car-item row1">{card}<ul><li>inner</li></ul></li>' for card in cards)
    found = value(spark, page, lambda h: F.transform(extract.card_fragments(h), extract.card_fields))
    assert [tuple(card) for card in found] == [("yes", "7", "M: 1"), ("b", None, None), (None, None, None)]


def test_last_page_follows_the_path(spark):
    spans = "".join(f'<span url="p,{i}"><b>{i}</b></span>' for i in range(1, 10))
    def page(inner):
        return f'<div id="s-list-car"><div><div>title</div><div><div>{spans}</div><div>{inner}</div></div></div></div><div><div>{spans}</div></div>'
    assert value(spark, page(f"<div><span>1</span></div><div>{spans}</div>"), extract.extract_last_page_col) == 8
    assert value(spark, page(f"<p>{spans}</p>"), extract.extract_last_page_col) is None


def test_texts_beside_inner_elements(spark):
    page = (
        '<span itemprop="name"><em><strong>no</strong></em><strong>Vantor</strong></span><span itemprop="name"><span></span><strong>Aero</strong></span>'
        '<div class="notes"><div>x <div>1/1/2020</div></div> on 5/03/2024 </div>'
        '<div class="contact-txt"><div><div>Địa chỉ: no</div></div><br> Địa chỉ: Đống Đa <p>x</p></div>')
    assert value(spark, page, extract.breadcrumb_names) == ["Vantor", "Aero"]
    assert value(spark, page, extract.published_date_text) == "5/03/2024"
    assert value(spark, page, extract.address_text) == "Đống Đa"
    specs = '<span class="inp"><span>no</span></span><span class="inp">5 <b>seats</b> in all</span><span class="inp"> </span><span class="inp"><span>a</span>b</span>'
    assert value(spark, specs, extract.spec_values) == ["5  in all", "", "b"]


@pytest.mark.parametrize("text", [
    "&#150; &#x80; &#129;", "&amp#33; &amp;#272;", "&notit; &notin; &copy2 &copy=1", "&#0; &#xD800; &#x110000; &#99999999999;", "&#; &#x; & &; &unknown; &#273",
    "&eacute;&EACUTE;&eacute &AMP;lt; &#X0110;&#00000272;", "no reference", "&&amp;&lt",
])
def test_references_as_the_standard_says(spark, text):
    assert value(spark, text, decode_entities) == html.unescape(text)


def test_references_in_attributes(spark):
    got = value(spark, "?a=1&copy=2&lt=3&amp;b&copyright&copy;&#38;", lambda c: decode_entities(c, in_attribute=True))
    assert got == "?a=1&copy=2&lt=3&b&copyright©&"
