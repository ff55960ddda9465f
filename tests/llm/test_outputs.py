"""Packing, archives, chat formatting, page texts and url verdicts on small rows."""

from __future__ import annotations

import gzip
import os
import random
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from autolot.llm.chat import conversation_digests, format_turns, parse, write_turn
from autolot.llm.conflict_packing import assign, pack_documents
from autolot.llm.html_text import extract_text, render
from autolot.llm.token_matrices import Vocabulary, best_fit_decreasing, pack_token_matrices
from autolot.llm.url_templates import MERGE_ERRORS, UrlRule, judge_urls, merge_branches
from autolot.llm.warc import digest, read_archives, read_records, write_archives

DOCUMENTS = "doc_id long, text string, source string, size long, cluster string"


def documents(spark, seed=4, n=300):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("abc é\n", k=rng.choice([1, 30, 90, 100, 101, 350]))) for _ in range(n)]
    texts[:6] = [None, "", " ", "same text", "Same  text", "same text"]
    rows = [(i, text, None if i == 9 else f"s{min(rng.randint(0, 9), 5)}", 0, "clash") for i, text in enumerate(texts)]
    return rows, spark.createDataFrame(rows, DOCUMENTS)


def test_packing_loses_nothing_and_mixes_sources(spark):
    rows, table = documents(spark)
    sequences = pack_documents(table, capacity=100).collect()
    parts, source = defaultdict(dict), {row[0]: row[2] for row in rows}
    for s in sequences:
        assert s["n_chars"] == len(s["text"]) == sum(s["lengths"]) <= 100
        assert len({source[i] for i in s["doc_ids"]}) == len(s["doc_ids"])
        assert len({3, 4, 5} & set(s["doc_ids"])) <= 1
        at = 0
        for i, begin, length in zip(s["doc_ids"], s["begins"], s["lengths"], strict=True):
            parts[i][begin], at = s["text"][at : at + length], at + length
    assert {i: "".join(text for _, text in sorted(found.items())) for i, found in parts.items()} == {r[0]: r[1] for r in rows if r[1]}


@pytest.mark.parametrize("block", [4, 128])
@pytest.mark.parametrize("n_sources", [1, 3, 40])
def test_pieces_go_to_the_tightest_compatible_sequence(monkeypatch, block, n_sources):
    monkeypatch.setattr("autolot.llm.conflict_packing._BLOCK", block)
    rng = random.Random(n_sources)
    pieces = [(rng.randint(1, 60), rng.choice([0, rng.randrange(n_sources)]), rng.randrange(150)) for _ in range(600)]
    names = assign(*map(np.array, zip(*pieces, strict=True)), 100)
    room, held = {}, defaultdict(set)
    for (length, source, cluster), name in zip(pieces, names.tolist(), strict=True):
        marks = {("source", source), ("cluster", cluster)}
        fits = [left for other, left in room.items() if left >= length and not held[other] & marks]
        assert (room[name] == min(fits) and not held[name] & marks) if fits else name not in room
        room[name] = room.get(name, 100) - length
        held[name] |= marks


def test_packing_one_source_and_a_very_long_text(spark):
    rows = [(None, f"{i} " * 20, "one", 0, "") for i in range(3000)] + [(1, "long é" * 500_000, "one", 0, "")]
    sequences = pack_documents(spark.createDataFrame(rows, DOCUMENTS), capacity=1000).collect()
    assert len(sequences) == 3000 + 3000 and sum(s["n_chars"] for s in sequences) == sum(len(r[1]) for r in rows)
    assert "".join(text for _, text in sorted((s["begins"][0], s["text"]) for s in sequences if s["doc_ids"] == [1])) == rows[-1][1]


def test_packing_without_rows(spark):
    assert pack_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert pack_documents(spark.createDataFrame([(1, None, "a", 0, "")], DOCUMENTS)).count() == 0


def test_best_fit_takes_the_tightest_row():
    lengths = np.array([6, 5, 4, 3, 2])
    assert best_fit_decreasing(lengths, 10).tolist() == [0, 1, 0, 1, 1]
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 65, 500)
    assert np.bincount(best_fit_decreasing(lengths, 64), lengths).max() <= 64


def test_token_matrices_give_back_every_document(spark):
    ranks = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"
    encoding = Vocabulary(ranks.read_bytes()).encoding
    rng = random.Random(8)
    texts = [None, "", " ", "a", "<|endoftext|> x", *("".join(rng.choices(" \n  ab'sé🙂.1", k=80)) for _ in range(150))]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = defaultdict(dict)
    for m in pack_token_matrices(table, str(ranks), width=32).collect():
        ids, positions = np.frombuffer(m["ids"], "<i4"), np.frombuffer(m["positions"], "<i4")
        assert len(ids) == m["n_rows"] * 32 == m["cumulative_lengths"][-1]
        for a, b, i, begin in zip(m["cumulative_lengths"], m["cumulative_lengths"][1:], m["doc_ids"], m["doc_begins"], strict=False):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 32 == (b - 1) // 32
            if i is None:
                assert set(ids[a:b].tolist()) == {50_256}
            else:
                found[i][begin] = ids[a:b].tolist()
    whole = {i: [token for _, part in sorted(parts.items()) for token in part] for i, parts in found.items()}
    assert whole == {i: [*encoding.encode_ordinary(t), 50_256] for i, t in enumerate(texts) if t}


PAGES = "page_id long, url string, html string, payload string"


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/ b\n", "<p>é", ""), (2, None, None, ""), (3, "http://a", "", ""), (4, "u", "<p>é", ""), (-5, "u", "WARC/1.1\r\n\r\n", ""), (6, "u", "x" * 20_000_000, "")]
    write_archives(spark.createDataFrame(pages, PAGES), str(tmp_path / "a"))
    found = read_archives(spark, str(tmp_path / "a"))
    got = {r["record_id"]: (r["kind"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in found.drop("payload").collect()}
    last = {html or "": i for i, _, html, _ in sorted(pages, key=lambda p: p[0])}
    for i, _, html, _ in pages:
        data, kept = (html or "").encode(), last[html or ""]
        told = ("response", None) if kept == i else ("revisit", f"<urn:page:{kept}>")
        assert got[f"<urn:page:{i}>"] == (*told, len(data), digest(data))


def record(n: int) -> bytes:
    block = f"text of record {n}".encode()
    return f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{n}>\r\nWARC-Block-Digest: sha1:{digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_damaged_archives_lose_only_the_damaged_records(packed):
    """The archives are damaged on purpose: a changed, a cut and a misplaced record."""
    parts = [gzip.compress(record(n)) if packed else record(n) for n in range(6)]
    parts[1] = parts[1][:-12] + b"\x00\x01" + parts[1][-10:]
    parts[3] = parts[3][: len(parts[3]) // 2]
    parts.append(b"junk at the end")
    data = b"".join(parts)
    found = list(read_records(data))
    assert [r.headers.get("warc-record-id") for r in found if r.kind != "gap"] == ["<urn:0>", "<urn:2>", "<urn:4>", "<urn:5>"]
    starts = np.cumsum([0, *map(len, parts)]).tolist()
    assert [(r.begin, r.end) for r in found if r.kind == "gap"] == [(starts[i], starts[i + 1]) for i in (1, 3, 6)]
    assert all(r.problem for r in found if r.kind == "gap")
    assert list(read_records(b"")) == []


@pytest.mark.parametrize("level", [0, 6])
def test_damage_inside_a_member_loses_only_the_damaged_records(level):
    """The members are damaged on purpose: a changed record, a wrong checksum, and a cut."""
    def ids(data):
        return [r.headers.get("warc-record-id", "")[5:-1] for r in read_records(data)]

    parts = [record(n) for n in range(6)]
    changed = gzip.compress(b"".join([*parts[:2], parts[2].replace(b"text", b"test"), *parts[3:]]), level)
    found = list(read_records(changed + gzip.compress(record(6))))
    assert [r.headers.get("warc-record-id") for r in found] == ["<urn:0>", "<urn:1>", None, "<urn:3>", "<urn:4>", "<urn:5>", "<urn:6>"]
    assert (found[2].kind, found[2].begin, found[2].end) == ("gap", 0, len(changed)) and "digest" in found[2].problem
    whole = gzip.compress(b"".join(parts), level)
    assert ids(whole[:-8] + bytes(8) + gzip.compress(record(6))) == [*"012345", "", "6"]
    assert ids(whole[:-8] + gzip.compress(record(6))) == [*"012345", "", "6"]
    cut = ids(whole[: len(whole) * 3 // 4] + gzip.compress(record(6)))
    assert cut[0] == "0" and cut[-2:] == ["", "6"] and len(cut) == len(set(cut))


def test_turns_read_back_whatever_they_hold():
    """Chat turns made up from pieces of the template itself."""
    rng = random.Random(6)
    pieces = ["\\", "\n", "</turn>", "### ", "assistant", ": ", "### user: ", "\n</turn>\n", "é", " "]
    turns = [(rng.choice(["user", "assistant", "", "a: b", "é"]), "".join(rng.choices(pieces, k=rng.randint(0, 9)))) for _ in range(3000)]
    written = [write_turn(*turn) for turn in turns]
    assert [turn[:2] for turn in parse("".join(written))] == turns


def test_conversation_digests(spark):
    """Conversations made up for the test, with missing and repeated turns."""
    from hashlib import sha256

    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, None, None), (3, None, "assistant", "</turn>"), (3, 2, "assistant", "é"), (3, 2, "assistant", "é")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, formatted long")
    found = {r["conv_id"]: r for r in conversation_digests(format_turns(table)).collect()}
    assert found[1]["turns_sha256"] == sha256(b"user\na\nassistant\nb\n").hexdigest() and found[1]["loss_chars"] == 1
    assert found[2]["turns_sha256"] == sha256(b"\n\n").hexdigest() and found[2]["loss_sha256"] == sha256(b"").hexdigest()
    assert found[3]["loss_sha256"] == sha256("</turn>éé".encode()).hexdigest() and found[3]["n_turns"] == 3
    assert conversation_digests(format_turns(table.limit(0))).count() == 0
    short = format_turns(table).withColumn("text_end", F.col("text_begin"))  # a mask that covers nothing
    assert {r["loss_chars"] for r in conversation_digests(short).collect()} == {0}


def test_long_runs_of_backslashes():
    """Texts made up to be slow to escape."""
    for text in ("\\" * 500_000, "\\" * 500_000 + "</turn>", "### " * 200_000):
        assert parse(write_turn("user", text))[0][:2] == ("user", text)


@pytest.mark.parametrize(("page", "text"), [
    ("", ""), ("plain   text", "plain text"), ("<p>a<p>b", "a\n\nb"), ("a<br>b<div>c</div>d", "a\nb\nc\nd"),
    ("<ul><li>a<li>b<ul><li>c</ul></ul>", "- a\n- b\n  \n  - c".replace("  \n", "\n")), ("<ol start=9><li>a<li>b</ol>", "9. a\n10. b"),
    ("<table><tr><th>long name<th>n<tr><td>a<td>22</table>", "long name | n\na         | 22"),
    ("<title>no</title><script>'</p>'</script><p hidden>no</p><p style='display: none'>no<b>no</b></p>a &amp; b<!-- no -->", "a & b"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("<b>a</i></b></div> b", "a b"), ("<p title='>'>a", "a"), ("a < b", "a < b"),
    ("<html><head><title>T</title><h1>Hi</h1><p>text", "Hi\n\ntext"), ("<head>\n<meta charset=utf-8><style>no</style>\ntext <b>b</b>", "text b"),
    ("<head><noscript><img>no</noscript><title>no</title></head>a", "a"),
    ("<div><td>text</td></div>", "text"), ("<tr><th>a</th> <td>b</td></tr>c", "a b\nc"), ("<p hidden><td>no</p>a", "a"),
    ("<div>a<svg/>b<math/>c</div>d", "abc\nd"), ("<object data=x><param name=y>other <b>text</b></object>", "other text"),
    ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>no</annotation></semantics></math>", "x=2"),
    ("<svg><title/><style>no</style><defs><text>no</text></defs><g>no<text>a<tspan>b</tspan></text><path/><text>c</text></g></svg>d", "ab\nc\nd"),
    ("a<svg><path/></svg>b", "ab"), ("<svg><foreignObject><p>a</p></foreignObject></svg>", "a"), ("<svg><path><p>a", "a"), ("<svg><text><![CDATA[a > b]]></text></svg>", "a > b"),
    ("<p title=\"5\" disc\">a</p>", "a"), ("<p data-x=it's>a</p>", "a"), ("<a b = '>' c=d=e/f ='>a</a> </ b>c</>", "a c"),
    ("a<!-->b<!--->c<!-- x --!>d<!-- - -- > -->e<!-- no", "abcde"),
    ("<div style='visibility:hidden'>no<b style='color: red; visibility: visible'>a</b><p>no</div>", "a"), ("<p style='display:none'>no<b style='display:block'>no</b>", ""),
    ("<table><tr style='visibility:collapse'><td style='visibility:visible'>no<tr><td>a</table>", "a"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a | b\n  | c"), ("<table><tr><td>a<td rowspan=0>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "a | b | c\nd |   | e\nf |   | g"),
    ("<table><tbody><tr><td rowspan=9>a<td>b<tbody><tr><td>c<td>d</table>", "a | b\nc | d"), ("<table><tr><td colspan=2>a<td>b<tr><td>c<td>d<td>e</table>", "a |   | b\nc | d | e"),
    (f"<table><tr><td>{'x' * 90}<td>b<tr><td>c<td>d</table>", f"{'x' * 90} | b\nc{' ' * 89} | d"),
])
def test_page_text(page, text):
    assert render(page) == text


@pytest.mark.parametrize("part", ["<i><div>x", "<td rowspan=9>x", "<tr><td>x<td>y", "<p title='x", "<!-- x --!>", "<svg><text>x"])
def test_long_pages_take_time_in_step_with_their_length(part):
    def seconds(n):
        began = time.process_time()
        render("<p><table><tr><td>" + part * n)
        return time.process_time() - began

    assert seconds(20_000) < 12 * max(seconds(5_000), 0.02)


def test_page_texts_of_odd_rows(spark):
    rows = [(1, None, None, ""), (2, "", "<div>" * 20_000 + "deep", ""), (3, "", "<td>" * 3000, ""), (3, "", "<p>x", "")]
    found = extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert Counter(map(tuple, found)) == Counter([(1, ""), (2, "deep"), (3, ""), (3, "x")])


def test_url_verdicts_follow_rules_and_templates(spark):
    rules = [UrlRule("block", "a.org/spam/"), UrlRule("allow", "a.org/"), UrlRule("block", "a.org/news/7")]
    urls = [f"http://x.a.org/spam/{i}.html" for i in range(40)] + [f"http://A.org/news/{i}" for i in range(40)]
    urls += [f"https://other.net/spam/{i}#x" for i in range(30)] + [f"https://other.net/news/{i}?q=/spam/" for i in range(30)]
    urls += [None, "", "no scheme", "http://", "http://ba.org/spam/1", "http://a.org"]
    rows = judge_urls(spark.createDataFrame([(i, u, "x", "") for i, u in enumerate(urls)], PAGES), rules).collect()
    found = {r["page_id"]: r for r in rows}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        if url and "/spam/" in url.split("?")[0]:
            assert found[i]["verdict"] == "block"
        elif url and "/news/7" in url and "org" in url:
            assert (found[i]["verdict"], found[i]["rule"]) == ("block", "a.org/news/7")
        else:
            assert found[i]["verdict"] == "allow"
    assert (found[40]["host"], found[40]["path"], found[40]["rule"]) == ("a.org", "/news/0", "a.org/")
    assert found[len(urls) - 1]["rule"] is None and found[len(urls) - 2]["rule"] is None
    assert found[len(urls) - 6]["host"] == "" == found[len(urls) - 4]["path"]


def test_url_templates_differ_between_branches(spark):
    """Whether segments vary is decided for each branch, below wildcards for all that they join."""
    names = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    urls = [f"http://a.org/blog/{name}{tail}" for name in names for tail in "uvwxy"]
    urls += [f"http://a.org/docs/{part}/{n}" for part in ("private", "public") for n in range(10, 21)]
    urls += ["http://b.org/go/in"] * 3000 + [f"http://b.org/tag/{name}" for name in names] + [f"http://b.org/by/{name}/{name}" for name in names]
    rules = [UrlRule("block", "a.org/docs/private/1"), UrlRule("allow", "a.org/docs/public/1")]
    rows = judge_urls(spark.createDataFrame([(i, u, "x", "") for i, u in enumerate(urls)], PAGES), rules).collect()
    assert {r["template"] for r in rows} == {"/blog/*", "/docs/private/0", "/docs/public/0", "/go/in", "/tag/*", "/by/*/*"}
    assert {r["path"]: r["verdict"] for r in rows if r["path"].endswith("/20")} == {"/docs/private/20": "block", "/docs/public/20": "allow"}


def test_small_steps_between_templates_dont_chain(spark):
    rng = random.Random(7)
    rows = [("steps", f"/{n}", 50, n) for n in range(8, 41)] + [("steps", "/none", 0, 0), ("two", "/a", 100, 1), ("two", "/b", 100, 2), ("two", "/c", 100, 99)]
    rows += [("random", f"/{i}", (n := rng.randint(1, 60)), rng.randint(0, n)) for i in range(300)]
    expected = {}
    for host in {row[0] for row in rows}:
        by_share, branches = defaultdict(list), []
        for _, template, labelled, blocked in (row for row in rows if row[0] == host and row[2]):
            by_share[blocked / labelled].append((template, labelled, blocked))
        for share, group in sorted(by_share.items()):
            n, k = sum(g[1] for g in group), sum(g[2] for g in group)
            if branches:
                pooled, error = branches[-1][2] / branches[-1][1], 0.0
                for labelled, blocked in (branches[-1][1:], (n, k)):
                    even = (blocked + 1) / (labelled + 2)
                    error += even * (1 - even) / labelled
            if not branches or share - pooled > MERGE_ERRORS * error**0.5:
                branches.append([[], 0, 0])
            branches[-1] = [branches[-1][0] + [g[0] for g in group], branches[-1][1] + n, branches[-1][2] + k]
        expected |= {(host, template): (n, k) for names, n, k in branches for template in names}
    found = merge_branches(spark.createDataFrame(rows, "host string, template string, labelled long, blocked long")).collect()
    assert {(r["host"], r["template"]): (r["branch_labelled"], r["branch_blocked"]) for r in found} == expected and len(found) == len(expected)
    assert expected["steps", "/8"] != expected["steps", "/40"] and expected["two", "/a"] == expected["two", "/b"] != expected["two", "/c"]
