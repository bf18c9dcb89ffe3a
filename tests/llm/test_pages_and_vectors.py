"""Operators on web pages and embeddings, against plain versions on small rows.  All pages are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from test_documents import plain_components

from commitflow.llm import queries, vector_dedup, vector_search, warc
from commitflow.llm.html_text import extract_main_text, main_text

PAGES = "page_id long, url string, html string, text string, payload string"
VECTORS = "vec_id long, embedding array<float>, label int, node string, v string, q string"
LONG = "The boat was on the river and they had to row it to the mill before the rain was over."

RUSSIAN = "Лодка стояла на реке, и им пришлось грести до самой мельницы, прежде чем кончился дождь и стало темно."
MENU = "<ul><li><a>One</a></li><li><a>Two</a></li></ul>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<html><head><title>T</title></head><body></body></html>", ""),
        (f"<nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>To.<p>{LONG}<br>x\n\t y</article><footer>&copy; {LONG}</footer>", f"A & B To. {LONG} x y"),
        (f"<body><div id=menu><a>Home</a></div><h1>Title</h1><p>{LONG}</p><p>So it was.</p><div class='cookie-notice'>{LONG}</div></body>", f"Title {LONG} So it was."),
        (f"<main><p>{LONG}</p><aside>{LONG}</aside><form>{LONG}<input></form><section class=comments><article><p>{LONG}</p></article></section></main>", LONG),
        (f"<nav><ul><li>Menu<article><p>{LONG}</p></article>", LONG),
        (f"<p>{LONG}</p><script>if (a<b) '<p>no</p>'</script><style>p{{}}</style><!-- <p>no</p> --><p>5 &lt; 6 &#233;&nbsp;&eacute;", f"{LONG} 5 < 6 é é"),
        (f"<article><p>{LONG} <a href='x>y'>link</a></p><div class='ad'>Buy <b>now</b></div><p>Yes.</p></article>", f"{LONG} link Yes."),
        ("<p>unclosed <b>bold <i>text", "unclosed bold text"),
        ("plain text, no markup", "plain text, no markup"),
        (f"<div>{LONG}</div><ul><li><a>One</a></li><li><a>Two</a></li><li><a>Three</a></li></ul>", LONG),
        (f"{MENU}<p>{RUSSIAN}</p><p>Да.</p><p>{RUSSIAN}</p>", f"{RUSSIAN} Да. {RUSSIAN}"),
        (f"{MENU}<h1>Rain</h1><p>It rained.</p><p>We left.</p>", "Rain It rained. We left."),
        (f"<article><p>{LONG}</p><section id='related-work'><h2 id='search-methods'>Search</h2><p>{LONG}</p></section><div id='social-impact'>So.</div></article>", f"{LONG} Search {LONG} So."),
        (f"<div class='overflow-hidden'><article><p>{LONG}</p></article></div>", LONG),
        (f"<div class='flex md:hidden'><article><p>{LONG}</p></article></div>", LONG),
        (f"<div style='overflow:hidden' data-id='share'><article><p>{LONG}</p></article></div>", LONG),
        (f"<div class='site-search-enabled'><p>{LONG}</p><p>Yes.</p></div>", f"{LONG} Yes."),
        (f"<body><form action='/'><nav><a href='/'>Home</a></nav><h1>Rain</h1><p>{LONG}</p></form><p>&copy; us</p></body>", f"Rain {LONG}"),
        (f"<a name='top'><h1>Rain</h1><p>{LONG}</p><p>{LONG}</p>", f"Rain {LONG} {LONG}"),
        (f"<article><p>{LONG}</p><ul><li><a href='/a'>Boats, 1990</a></li><li><a href='/b'>Mills, 1991</a></li></ul></article>", f"{LONG} Boats, 1990 Mills, 1991"),
        (f"<p>{LONG}</p><aside><article><p>Teaser: {LONG}</p></article></aside>", LONG),
        (f"<p>{LONG}</p><section id='sharing-and-login'><h2 id='sharing'>Sharing</h2><p>{LONG}</p></section>", f"{LONG} Sharing {LONG}"),
        (f"<article><p>{LONG}</p><div class='related-posts'>{LONG}</div><section id='comments'>{LONG}</section><div id='share-buttons'>Share</div></article>", LONG),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_main_text_keeps_one_row_per_page(spark):
    rows = [(1, None, None, "a", "b"), (2, "u", f"<p>{LONG}", "a", "b"), (2, "u", f"<p>{LONG}", "a", "b"), (None, "u", "x", "a", "b")]
    found = extract_main_text(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((str(r.page_id), str(r.url), r.text) for r in found) == [("1", "None", ""), ("2", "u", LONG), ("2", "u", LONG), ("None", "u", "x")]
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_archives_give_back_every_payload(spark, out_root):
    big, same = "<p>é\r\n\r\nWARC/1.1\r\n" * 900, "s" * 100
    htmls = [None, "", "short", "short", same, same, same, big, big, "0\r\n\r\n", "t" * 99, "t" * 99]
    pages = spark.createDataFrame([(k, None if k == 1 else f"http://x/{k}\nA: b", h, "a", "b") for k, h in enumerate(htmls)], PAGES)
    for number, compression in enumerate(("gzip", "none")):
        folder = f"{out_root}/archives-{number}"
        warc.write_archives(pages.repartition(3), folder, segment_bytes=700, compression=compression)
        found = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
        assert len(found) == len(htmls)
        for k, html in enumerate(htmls):
            record, first = found[f"urn:page:{k}"], htmls.index(html)
            if first < k and len(html or "") >= 100:
                assert (record.record_type, record.refers_to, record.payload) == ("revisit", f"urn:page:{first}", None)
            else:
                assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, (html or "").encode())
    none = f"{out_root}/no-archives"
    warc.write_archives(pages.limit(0), none)
    assert warc.read_archives(spark, none).count() == 0


def test_every_row_has_a_record_of_its_own(spark, out_root):
    big, same = "b" * 200_000, "s" * 150
    rows = [(1, same), (2, same), (2, "other" * 40), (3, big), (3, big), (None, "x"), (None, "x"), (None, same), (4, "y"), (4, "z"), (5, None)]
    folder = f"{out_root}/repeated"
    spark.createDataFrame([(k, "u", h, "a", "b") for k, h in rows], PAGES).write.parquet(f"{folder}/pages.parquet")
    found = queries.archived_pages(spark, folder).collect()
    digest = {h: hashlib.sha256((h or "").encode()).hexdigest() for _, h in rows}
    assert sorted((str(r.page_id), r.payload_digest) for r in found) == sorted((str(k), digest[h]) for k, h in rows)
    revisits = sorted((str(r.page_id), r.refers_to) for r in found if r.record_type == "revisit")
    assert revisits == [("2", 1), ("3", 3), ("None", 1)]


def test_a_missing_segment_is_an_error():
    blocks = [b for _, b in warc.parse_records(b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\ncontent-length: 0\r\n\r\n\r\n\r\n")]
    assert blocks == [b"abc", b""]
    with pytest.raises(ValueError, match="cut off"):
        list(warc.parse_records(b"WARC/1.1\r\nContent-Length: 30\r\n\r\nabc"))


def test_archived_pages_on_odd_tables(spark, data_root):
    pages = {r.page_id: (r.html or "").encode() for r in queries.table(spark, f"{data_root}/odd", "pages").collect()}
    found = queries.archived_pages(spark, f"{data_root}/odd").collect()
    assert sorted(r.page_id for r in found) == sorted(pages)
    for r in found:
        first = min(k for k, v in pages.items() if v == pages[r.page_id])
        again = first != r.page_id and len(pages[r.page_id]) >= 100
        assert (r.payload_bytes, r.payload_digest) == (len(pages[r.page_id]), hashlib.sha256(pages[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first) if again else ("response", None))


def odd_vectors(rng: np.random.Generator, width: int = 16) -> list:
    """Crowds of near vectors, chains, exact copies, and vectors that take no part."""
    rows: list = [None, [0.0] * width, [float("nan")] * width, [float("inf")] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), [], [1.0], [2.0]]
    for size in [1] * 60 + [2] * 30 + [5] * 8 + [90]:
        centre = rng.standard_normal(width)
        rows += [(centre + rng.standard_normal(width) * 0.25 * rng.random()).tolist() for _ in range(size)]
    rows += [rows[20]] * 7 + [(np.array(rows[21]) * 3).tolist(), (np.array(rows[21]) * -1).tolist()]
    return rows


def test_linked_vectors_equal_all_pairs(spark):
    vectors = odd_vectors(np.random.default_rng(1))
    table = spark.createDataFrame([(3 * k + 1, v, 1, "a", "b", "c") for k, v in enumerate(vectors)], VECTORS)
    found = {r.vec_id: r for r in vector_dedup.near_vectors(table, k=6, block=64).collect()}
    unit = {}
    for k, v in enumerate(vectors):
        if v and None not in v and np.isfinite(v).all() and np.any(v):
            x = np.zeros(16)
            x[: len(v)] = np.array(v, np.float32)
            unit[3 * k + 1] = x / np.linalg.norm(x)
    ids = [3 * k + 1 for k in range(len(vectors))]
    linked = {(a, b) for a in unit for b in unit if a != b and unit[a] @ unit[b] >= 0.9}
    assert len(linked) > 2000
    assert {i: found[i].n_links for i in ids} == {i: sum((i, b) in linked for b in unit) for i in ids}
    assert {i: found[i].component_id for i in ids} == plain_components(ids, lambda a, b: (a, b) in linked)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0
    assert vector_dedup.near_vectors(table.where("vec_id <= 16")).count() == 6


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_top_scores_equal_brute_force(spark, scale):
    rows = [v if v is None else [x if x is None else x * scale for x in v] for v in odd_vectors(np.random.default_rng(2))]
    table = spark.createDataFrame([(k, v, 1, "a", "b", "c") for k, v in enumerate(rows)], VECTORS)
    vectors = vector_search.quantized(table)
    found = vector_search.exact_top_k(vectors, vectors.where("vec_id % 10 = 0"), k=5, pivots=6, rings=5, pack=40, query_block=7).collect()
    whole = {}
    for k, v in enumerate(rows):
        if v is not None and None not in v and np.isfinite(np.array(v, np.float32)).all():
            whole[k] = [int(np.floor(256 * float(np.float32(x)))) for x in v]
    expected = []
    for a in [k for k in whole if k % 10 == 0]:
        scores = sorted((-sum(x * y for x, y in zip(whole[a], whole[b], strict=False)), b) for b in whole if b != a)
        expected += [(a, n, b, -s) for n, (s, b) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r) for r in found) == expected
    first = vectors.where("vec_id = 20")
    again = vectors.union(first.crossJoin(spark.range(40)).select("vec_id", "q")).union(first.selectExpr("vec_id", "transform(q, x -> x + 1000000000)"))
    found = vector_search.exact_top_k(again, first, k=5, pivots=6, rings=5, pack=40, query_block=7).collect()
    assert sorted(tuple(r) for r in found) == [row for row in expected if row[0] == 20]  # rows of a query's id ask once, and don't find each other
    few = vectors.where("vec_id in (10, 11, 12)")
    assert vector_search.exact_top_k(few, few, k=5).count() == 6
    assert vector_search.exact_top_k(vectors.limit(0), vectors, k=5).count() == 0


def test_vectors_are_never_sent_through_the_driver(spark, capsys):
    rng = np.random.default_rng(5)
    vectors = spark.createDataFrame([(k, rng.integers(-9, 9, 4).tolist()) for k in range(60)], "vec_id long, q array<long>")
    found = vector_search.exact_top_k(vectors, vectors.where("vec_id % 10 = 0"), k=5, pivots=6, rings=5)
    found.collect()
    found.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [ring" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
