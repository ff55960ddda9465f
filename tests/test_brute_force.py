"""Queries without a SQL statement, checked against plain-Python versions on the small tables."""

from __future__ import annotations

import json
import re
from collections import Counter
from html.parser import HTMLParser
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from autolot.schemas import LISTING_COLUMNS, REQUEST_FIELDS


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def python_replay(state: list[dict], snaps: list[dict]):
    state = [dict(r) for r in state]
    counts = []
    for day in sorted({r["crawl_date"] for r in snaps}):
        iso = day.isoformat()
        snap = [r for r in snaps if r["crawl_date"] == day and r["id"] is not None]
        ids = {r["id"] for r in snap}
        known = {r["id"] for r in state}
        newly_deleted = 0
        for r in state:
            if r["id"] in ids:
                r["updated_at"] = iso
            elif r["deleted_at"] is None:
                r["deleted_at"] = iso
                newly_deleted += 1
        added = [dict({c: None for c in LISTING_COLUMNS}, id=r["id"], href=r["href"], price=r["price"],
                      updated_at=r["updated_at"]) for r in snap if r["id"] not in known]
        counts.append((day, len(snap), len(ids - known), len(ids & known), newly_deleted, len(state) + len(added)))
        state.extend(added)
    return state, counts


def as_bag(rows) -> Counter:
    return Counter(tuple(r[c] for c in LISTING_COLUMNS) for r in rows)


TEXT = [n for n, t in REQUEST_FIELDS if t.simpleString() == "string"]
INTS = [n for n, t in REQUEST_FIELDS if t.simpleString() == "bigint"]


def python_parse(body):
    """The validation rules, with Python's json module; None means rejected."""
    if body is None:
        return None
    try:
        obj = json.loads(body, object_pairs_hook=lambda pairs: dict(pairs) if len({k for k, _ in pairs}) == len(pairs)
                         else (_ for _ in ()).throw(ValueError("repeated key")))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name in TEXT:
        v = obj.get(name)
        if v is not None and not isinstance(v, str):
            return None
        out[name] = v
    for name in INTS:
        v = obj.get(name)
        if v is None:
            out[name] = None
        elif isinstance(v, bool) or isinstance(v, float):
            return None
        elif isinstance(v, int):
            if not -2**63 <= v < 2**63:
                return None
            out[name] = v
        elif isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
            out[name] = int(v) if int(v) < 2**63 else None
        else:
            return None
    return out


VOID = {"br", "img", "meta", "input", "hr", "link", "source", "wbr"}


class Elements(HTMLParser):
    """Every element with its attributes, its parent and its direct text nodes, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.all, self.stack, self.last_data = [], [], False

    def handle_starttag(self, tag, attrs):
        el = {"tag": tag, "attrs": dict(attrs), "texts": [], "parent": self.stack[-1] if self.stack else None}
        self.all.append(el)
        self.last_data = False
        if tag not in VOID:
            self.stack.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                del self.stack[i:]
                break
        self.last_data = False

    def handle_data(self, data):
        if not self.stack or not data:
            return
        texts = self.stack[-1]["texts"]
        if self.last_data and texts:
            texts[-1] += data
        else:
            texts.append(data)
        self.last_data = True


def python_details(html: str) -> dict:
    p = Elements()
    p.feed(html)
    p.close()
    els = p.all
    labels = [t.strip().replace(":", "") for e in els if e["tag"] == "label" and e["attrs"].get("for") == "mail"
              for t in e["texts"]]
    values = [t.strip() for e in els if e["tag"] == "span" and e["attrs"].get("class") == "inp" for t in e["texts"]]
    pairs = {}
    for label, value in zip(labels, values):
        pairs[label] = value
    names = [t for e in els if e["tag"] == "strong" and e["parent"] is not None and e["parent"]["tag"] == "span"
             and e["parent"]["attrs"].get("itemprop") == "name" for t in e["texts"]]
    notes = next((e for e in els if e["tag"] == "div" and e["attrs"].get("class") == "notes"), None)
    date = None
    if notes is not None and notes["texts"]:
        m = re.search(r"[0-9]+/[0-9]+/[0-9]+", notes["texts"][0].strip())
        date = m.group(0) if m else None
    contact = [t for e in els if e["tag"] == "div" and e["attrs"].get("class") == "contact-txt" for t in e["texts"]]
    hit = next((t for t in contact if "Địa chỉ:" in t), None)
    return {"pairs": pairs, "brand": names[0] if names else None, "name_car": names[1] if len(names) > 1 else None,
            "published_date": date, "address": hit.strip().replace("Địa chỉ: ", "") if hit is not None else ""}


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_detail_extraction_equals_a_python_html_walk(spark, request, which):
    from autolot.operators import extract
    folder = request.getfixturevalue(which)
    pages = spark.read.parquet(str(Path(folder) / "detail_pages.parquet"))
    want = {}
    for r in load(folder, "detail_pages"):
        if r["http_status"] == 200:
            want[(r["url"], r["fetched_at"].replace(tzinfo=None))] = python_details(r["html"])
    pairs = {}
    for r in extract.extract_spec_pairs(pages).collect():
        pairs.setdefault((r["url"], r["fetched_at"]), {})[r["label"]] = r["value"]
    got = {(r["url"], r["fetched_at"]): r for r in extract.extract_details(pages).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert pairs.get(k, {}) == w["pairs"], k
        g = got[k]
        assert (g["brand"], g["name_car"], g["published_date"], g["address"]) == \
            (w["brand"], w["name_car"], w["published_date"], w["address"]), k


def python_cards(html: str) -> list[dict]:
    """Cards of a search page: row1 cards in page order, then row2 cards."""
    p = Elements()
    p.feed(html)
    p.close()
    els = p.all

    def inside(el, anc):
        while el is not None:
            if el is anc:
                return True
            el = el["parent"]
        return False

    out = []
    for cls in ("car-item row1", "car-item row2"):
        for li in (e for e in els if e["tag"] == "li" and e["attrs"].get("class") == cls):
            a = next((e for e in els if e["tag"] == "a" and e["parent"] is li), None)
            link = a["attrs"].get("href") if a is not None else None
            cb3 = next((e for e in els if e["tag"] == "div" and e["attrs"].get("class") == "cb3" and inside(e, li)), None)
            b = next((e for e in els if e["tag"] == "b" and cb3 is not None and e["parent"] is cb3), None)
            price = b["attrs"].get("content") if b is not None else None
            cb5 = next((e for e in els if e["tag"] == "div" and e["attrs"].get("class") == "cb5" and inside(e, li)), None)
            span = next((e for e in els if e["tag"] == "span" and e["attrs"].get("class") == "car_code"
                         and cb5 is not None and inside(e, cb5)), None)
            code = "".join(span["texts"]) if span is not None else None
            out.append({"link": link, "price": price, "code": code})
    return out


def python_ingest(folder: str):
    from autolot.presets import SPEC_LABELS
    state, _ = python_replay(load(folder, "listing_state"), load(folder, "crawl_snapshots"))
    pages = {}
    for r in load(folder, "search_pages"):
        pages.setdefault((r["url"], r["crawl_date"]), r)
    details = [r for r in load(folder, "detail_pages") if r["http_status"] == 200]
    parsed = {}
    for day in sorted({d for _, d in pages}):
        day_pages = [r for (u, d), r in pages.items() if d == day]
        cut = {}
        cards_of = {}
        for r in day_pages:
            cards = python_cards(r["html"])
            cards_of[r["url"]] = cards
            empty = not [c for c in cards if c["link"] is not None] or not [c for c in cards if c["price"] is not None] \
                or not [c for c in cards if c["code"] is not None]
            if empty:
                cut[r["section"]] = min(cut.get(r["section"], 10**9), r["page_no"])
        snap = []
        for r in sorted(day_pages, key=lambda r: (r["section"], r["page_no"])):
            if r["page_no"] >= cut.get(r["section"], 10**9):
                continue
            for c in cards_of[r["url"]]:
                if c["code"] is None:
                    continue
                snap.append({"id": c["code"], "href": "https://otocu.example.test/" + c["link"] if c["link"] is not None
                             else None, "price": int(c["price"]) if c["price"] is not None and c["price"].isdigit()
                             else None, "updated_at": day.isoformat()})
        iso = day.isoformat()
        ids = {s["id"] for s in snap}
        known = {r["id"] for r in state}
        for r in state:
            if r["id"] in ids:
                r["updated_at"] = iso
            elif r["deleted_at"] is None:
                r["deleted_at"] = iso
        created = [s for s in snap if s["id"] not in known]
        state.extend(dict({c: None for c in LISTING_COLUMNS}, **s) for s in created)
        for cid in {s["id"] for s in created}:
            hrefs = {s["href"] for s in created if s["id"] == cid and s["href"] is not None}
            fetched = [d for d in details if d["url"] in hrefs and d["fetched_at"].date() <= day]
            if not fetched:
                continue
            best = min(fetched, key=lambda d: (-d["fetched_at"].timestamp(), d["url"]))
            key = (best["url"], best["fetched_at"])
            if key not in parsed:
                parsed[key] = python_details(best["html"])
            w = parsed[key]
            fields = {"brand": w["brand"], "name_car": w["name_car"], "address": w["address"],
                      "published_date": w["published_date"]}
            for label, col in SPEC_LABELS:
                v = w["pairs"].get(label)
                if col in ("year", "seats", "doors"):
                    m = re.search(r"[0-9]+", v.replace(".", "")) if v is not None else None
                    fields[col] = int(m.group(0)) if m else None
                else:
                    fields[col] = v.strip() if v is not None else None
            for r in state:
                if r["id"] == cid:
                    r.update(fields)
    return state
