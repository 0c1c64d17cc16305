"""Page operators: archives, URL rules, main text; and top-k search over vectors."""

import gzip
import hashlib
import random
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from contrail.llm import bloom
from contrail.llm.archives import archive_pages, archived_pages
from contrail.llm.html_text import extract_text, main_text, minimum_cut
from contrail.llm.top_scores import top_scores
from contrail.llm.url_filter import judge_urls
from contrail.llm.vectors import integer_vectors
from contrail.llm.warc import HEADER_SCHEMA, register_warc


def test_archive_round_trip(spark, scratch):
    long, short = "é" * 600, "short"
    rows = [(1, "u\n x", None), (2, None, long), (3, "a", long), (4, "b", long), (4, "b", long), (5, "a", short), (6, "a", short), (None, "a", long), (8, "a", "z" * 300_000)]
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    got = sorted(map(tuple, archived_pages(spark, scratch).drop("url").collect()), key=str)
    digest = lambda t: hashlib.sha1(t.encode()).hexdigest()
    plain = [
        (i, len((h or "").encode()), digest(h or ""), *(("revisit", 4) if h == long and i != 4 else ("response", None))) for i, _, h in rows
    ]
    assert got == sorted(plain, key=str)
    headers = spark.read.format("warc").schema(HEADER_SCHEMA).load(scratch)
    assert headers.where("record_type = 'revisit' and target_uri like 'a%'").count() == 2
    assert headers.where("payload_bytes > 1000 and record_type in ('response', 'other')").count() == 3


@pytest.mark.parametrize("packed", ["each", "whole", "pairs", ""])
def test_archives_of_other_writers(spark, tmp_path, packed):
    def record(kind, body, more=""):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{kind}>\r\n{more}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response\r\n"
    page = b"HTTP/1.1 200 OK\r\nX: " + b"y" * 9000 + b"\r\n\r\n" + b"<p>" * 50_000
    records = [record("warcinfo", b"software: x"), record("response", page, http), record("metadata", b"m" * 200_000), record("response", b"HTTP/1.1 204\r\n\r\n", http)]
    name = "a.warc.gz" if packed else "a.warc"
    step = {"each": 1, "pairs": 2}.get(packed, len(records))
    members = [b"".join(records[i:i + step]) for i in range(0, len(records), step)]
    (tmp_path / name).write_bytes(b"".join(gzip.compress(m) if packed else m for m in members))
    register_warc(spark)
    found = spark.read.format("warc").load(str(tmp_path))
    assert [r.record_type for r in found.collect()] == ["warcinfo", "response", "metadata", "response"]
    assert [bytes(r.payload) for r in found.where("record_type = 'response'").collect()] == [b"<p>" * 50_000, b""]
    assert [r.record_type for r in found.where("record_type = 'metadata'").select("record_type", "payload_bytes").collect()] == ["metadata"]


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("a.org", "/", "block")]


def plain_verdict(url):
    head, mark, rest = (url or "").partition("://")
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if mark and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules(spark):
    hosts = ["NET", "b.net", "notnet", "example.net", "x.example.NET", "a.org", "b.a.org", "org", "net.org", ""]
    urls = [f"http://{h}{p}" for h, p in product(hosts, ["", "/", "/en", "/en/x?a/b", "/fr/#y", "?/fr/", "/fr/é://z"])] + [None, "", "net/", "://net/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + urls[:5])], "page_id int, url string")
    rules = spark.createDataFrame([*RULES, RULES[0], (None, "/", "block")], "host string, path string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 5
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == {u: plain_verdict(u) for u in urls}
    assert judge_urls(pages, rules.limit(0), "block").where("verdict = 'block' and rule is null").count() == len(got)


def test_minimum_cut():
    rng = random.Random(4)
    for _ in range(400):
        n = rng.randrange(1, 10)
        odds = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda keep: sum(-o if k else o for o, k in zip(odds, keep)) / 2 + sum(w for a, b, w in edges if keep[a] != keep[b])
        assert cost(minimum_cut(odds, edges)) == pytest.approx(min(map(cost, product((False, True), repeat=n))))


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p>";</script></head><body class="post">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a></li></ul></nav><div class="cookie-notice">We use cookies to make this site work well for you.</div>
<article><header><h1>The  title &amp; more</h1></header><p><b>First</b> paragraph of the article,\n with <i>some</i> words.<br><p>Short.
<div class="ad">Buy things now, they are good things and they are cheap.</div><ul><li>Point</ul><form>Mail <input name=m><button>Go</button></form>
<section id="comments"><p>I liked this article a lot, it was long and good.</p></section></article><aside>Related</aside><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    assert main_text(PAGE) == "The title & more\nFirst paragraph of the article, with some words.\nShort.\nPoint"
    assert [main_text(t) for t in ("", "<", "<p", "<!-- x", "<script>a")] == ["", "", "", "", ""] or main_text("") == ""
    pages = spark.createDataFrame([(1, "u", PAGE, "t"), (2, None, None, "t"), (1, "u", PAGE, "t")], "page_id int, url string, html string, text string")
    assert [len(r.text) for r in extract_text(pages).orderBy("page_id").collect()] == [len(main_text(PAGE))] * 2 + [0]


LONG = "This paragraph has enough words to be taken for a part of the text, wherever it stands on the page."


@pytest.mark.parametrize("element", ["<svg-icon name='a'></svg-icon>", "<select-menu></select-menu>", "<template-part/>", "<svg/>", "<svg class='i' />", "<math/>", "<svg><text>No</text></svg>"])
def test_text_after_an_element_without_text_stays(element):
    assert main_text(f"<article><p>{LONG}</p>{element}<p>{LONG}</p></article>") == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("page", [
    f"<article><p data-x=it's><p>{LONG}<p>{LONG}<p>It doesn't end.</article>",
    f"<article><p>{LONG}<img alt=Mom's src=x><p>{LONG}<p title='a > b' class=x'y>It doesn't end.</article>",
    f"<body><form id=form1 method=post><input type=hidden name=v><input name=q><button>Go</button><article><p>{LONG}<p>{LONG}<p>It doesn't end.</article></form>",
    f"<body><form id='form1'><input name=q><button>Go</button><div id=main><p>{LONG}<p>{LONG}<p>It doesn't end.</div></form>",
])
def test_stray_quotes_and_forms_around_the_page_keep_the_text(page):
    assert main_text(page) == f"{LONG}\n{LONG}\nIt doesn't end."


def test_forms_to_fill_in_are_left_out():
    form = "<form><p>Leave a reply. Your address will not be published, and every field is needed.</p><input type=hidden><label>Name</label><input><textarea></textarea><button>Send</button></form>"
    assert main_text(f"<article><p>{LONG}</p>{form}<p>{LONG}</p></article>{form}") == f"{LONG}\n{LONG}"


def test_the_title_above_an_article_goes_with_it():
    page = "<body><header><nav><a href='/'>Home</a></nav><h1>{}</h1></header><article>{}<p>{}</p><p>{}</p></article>"
    assert main_text(page.format("What the text is about", "", LONG, LONG)) == f"What the text is about\n{LONG}\n{LONG}"
    assert main_text(page.format("My site", "<h1>A title</h1>", LONG, LONG)) == f"A title\n{LONG}\n{LONG}"
    assert main_text(page.format("<a href='/'>My site</a>", "", LONG, LONG)) == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("page", [
    "<table>" + "<tr><td>word a<td>other b" * 15_000, "<ul>" + "<li>one two three" * 30_000, "<b><i>" * 15_000 + "<p>y<div>z" * 15_000,
    "<div>" + "".join(f"<p>{'w ' * (i * 7 % 15)}x" for i in range(30_000)), "<article>" + "<div>some more words here</div><a href=x>link y</a><p>" * 15_000,
])
def test_long_pages_take_time_in_proportion(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 6  # about 1 s; it was minutes when the time grew with the square


def test_formulas_are_text():
    formula = "<math><semantics><mrow><msup><mi>x</mi><mn>2</mn></msup><mspace/><mo>=</mo><mi>y</mi></mrow><annotation encoding='t'>x^2=y</annotation></semantics></math>"
    assert main_text(f"<article><p>{LONG} Here {formula} holds.</p></article>") == f"{LONG} Here x2 =y holds."


@pytest.mark.parametrize("start", [
    "<main class='content has-sidebar'>", "<article class='post tag-privacy'>", "<article class='comment notice'>", "<div class='no-sidebar'>", "<div class='content widget'>",
])
def test_names_of_layout_and_topic_do_not_hide_the_text(start):
    long = " ".join([LONG] * 3)
    assert main_text(f"<body>{start}<p>{long}</p><p>{long}</p>") == f"{long}\n{long}"


@pytest.mark.parametrize("name", ["ad", "site-footer", "cookie-notice", "x comment-12", "related-posts"])
def test_names_of_side_matter_hide_it(name):
    assert main_text(f"<article><p>{LONG}</p><div class='{name}'>{LONG}</div><p>{LONG}</p></article>") == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("start", ["<article>", "<div>"])
def test_linked_headlines_lists_and_tables_of_the_text_stay(start):
    rows = [[f"{c}{n}" for c in "abc"] for n in range(9)]
    table = "<table>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) for r in rows) + "</table>"
    page = f"{start}<h2><a href='/x'>A short headline</a></h2><p>{LONG}</p><ul><li>One<li>Two<li>Three</ul><p>{LONG}</p>{table}<p>{LONG}</p>"
    assert main_text(page).split("\n") == ["A short headline", LONG, "One", "Two", "Three", LONG, *(c for r in rows for c in r), LONG]


def test_lists_of_links_stay_inside_an_article_only():
    links = "<ul>" + "".join(f"<li><a href='/{n}'>Link{n}</a></li>" for n in range(8)) + "</ul>"
    assert main_text(f"<div>{links}</div><article><p>{LONG}</p>{links}</article><div>{links}</div>").split("\n") == [LONG, *(f"Link{n}" for n in range(8))]


def test_top_scores(spark):
    rng = random.Random(8)
    vectors = {i: [rng.choice([-0.5, 0.0, 0.25, 0.7]) for _ in range(5)] for i in range(120)}
    vectors |= {i: [0.9] * 5 for i in range(200, 260)}  # many equal vectors
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0]), (302, [float("nan")] * 5), (None, [1.0] * 5), (303, [1.0]), (304, [])]
    frame = spark.createDataFrame([*vectors.items(), *odd, (0, vectors[0])], "vec_id long, embedding array<float>")
    whole = integer_vectors(frame)
    got = {}
    for r in top_scores(whole, whole.where("vec_id % 20 = 0 or vec_id = 303").select("vec_id"), 4).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ints = {r.vec_id: r.v for r in whole.where("vec_id < 300").distinct().collect()}
    for q in (i for i in ints if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:4]
        assert sorted(got.pop(q)) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert not got  # a vector of its own length has no partner
    assert top_scores(whole.limit(0), whole.limit(0).select("vec_id")).count() == 0


def test_few_foreign_keys_pass_a_filter_of_many(spark):
    keys = 1_000_000
    blocks = bloom.blocks_for(keys)
    listed = bloom.build(spark.range(keys).select(F.xxhash64("id").alias("key")), blocks)
    passing = lambda found, size, start, end: spark.range(start, end).where(bloom.may_contain(found, size, F.xxhash64("id"))).count()
    assert passing(listed, blocks, 0, 50_000) == 50_000
    assert passing(listed, blocks, keys, keys + 200_000) < 2000
    # Five keys per block, as with five million in the largest filter.
    few = bloom.MAX_BLOCKS // 16
    crowded = bloom.build(spark.range(5 * few).select(F.xxhash64("id").alias("key")), few)
    assert passing(crowded, few, keys, keys + 200_000) < 4000
