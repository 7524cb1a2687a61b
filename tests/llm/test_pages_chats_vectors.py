"""Archives, page text, chat format and vector search on small tables; all content is made up for the tests."""

import base64
import hashlib
from datetime import UTC, datetime
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import chat, curves, warc, wrappers
from tradeflow.llm.workspace import Workspace


def test_archive_round_trip(spark):
    tricky = "<p>WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n</p>\r\n\r\n"
    pages = [(1, "http://a/1", "same"), (5, None, "same"), (3, "http://b/\r\nX: y", "same"), (2, "u", tricky), (4, "ü", "é" * 9), (6, "u", ""), (7, "u", None), (None, "u", "alone")]
    work = Workspace(spark, "test")
    run = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{work.path}/a", work)
    got = {r.page_id: r for r in warc.read_archive(spark, f"{work.path}/a", run).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        record, payload = got[page_id], (html or "").encode()
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = {"same": 5, "": 7, None: 7}.get(html, page_id)
        assert (record.record_type, record.refers_to) == (("response", None) if original == page_id else ("revisit", original))
        assert record.payload is None if original != page_id else bytes(record.payload) == payload


def test_archive_dates_are_utc_in_any_session(spark):
    work, zone = Workspace(spark, "test"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        before = datetime.now(UTC).replace(microsecond=0)
        warc.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), f"{work.path}/a", work)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    (date,) = [r.value[11:31] for r in spark.read.text(f"{work.path}/a").collect() if r.value.startswith("WARC-Date: ")]
    assert before <= datetime.strptime(date, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC) <= datetime.now(UTC)


def test_revisits_get_the_size_of_their_payload(spark):
    rows = [(1, "revisit", 2, "D", None), (2, "response", None, "D", 5), (3, "response", None, "E", 0), (3, "response", None, "E", 0)]
    headers = spark.createDataFrame(rows, "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long")
    assert sorted((r.page_id, r.payload_bytes) for r in warc.resolve_revisits(headers).collect()) == [(1, 5), (2, 5), (3, 0), (3, 0)]


def test_main_text_leaves_other_regions_out():
    page = """<html><head><title>T</title></head><body><header>H</header><div id="cookie-notice">c</div>
      <article class=post><header><h1>Title &amp;c</h1></header><p>a  b<b>c</b><i>d</i><p>e &lt;x&gt;<br>f
      <div class="ad">AD</div><ul><li>1<li>2</ul><form>x<input></form><script>var t="</p>";</script>
      <section class="comments"><p>bad</section></article><aside>z</aside><footer>f</footer>"""
    assert wrappers.main_text(page) == "Title &c a bcd e <x> f 1 2"
    assert wrappers.main_text(None) == wrappers.main_text("") == ""
    assert wrappers.main_text("<p>only") == "only"


def test_wrapper_finds_fixed_texts_of_a_host(spark):
    page = "<body><div><h2>Our site</h2></div><div><p>{}</p><p>{}</p></div><div><span>All rights</span></div></body>"
    rows = [(i, f"http://h/{i}", page.format(f"first {i}", f"second {i}")) for i in range(5)] + [(9, None, None)]
    got = {r.page_id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "first 3 second 3" and got[9] == ""


def host_slots(*pages):
    """What the wrapper of a host with these pages knows."""
    return wrappers.story_slots(reduce(wrappers.align, (wrappers.page_wrapper(list(wrappers.page_texts(page))) for page in pages)))


def test_wrappers_align():
    one = wrappers.page_wrapper(list(wrappers.page_texts("<ul><li>a</li><li>b</li></ul><p>x</p>")))
    two = wrappers.page_wrapper(list(wrappers.page_texts("<ul><li>a</li></ul><h1>n</h1><p>x</p>")))
    both = [(token.place, token.key is None, token.optional) for token in wrappers.align(one, two)]
    assert both == [("/li", True, False), ("/h1", False, True), ("/p", False, False)]


def test_wrapper_does_not_grow_with_pages():
    random = np.random.default_rng(3)
    tags = "div section ul p h2 table".split()
    sizes, wrapper = [], []
    for page in range(600):
        layout = "".join(f"<{tag}><p>{page}</p>" + f"</{tag}>" * int(random.integers(2)) for tag in random.choice(tags, 30))
        wrapper = wrappers.align(wrapper, wrappers.page_wrapper(list(wrappers.page_texts(layout))))
        sizes.append(len(wrapper))
    assert sizes[-1] == sizes[99] <= len(tags)


def test_comments_and_teasers_are_no_story():
    page = """<main><article><h1>T{0}</h1><p class="social">Social {0}.</p><p class="reply">He replied {0}.</p></article>
      <article class="comment"><p>{1}</p></article><article><p>More: {0}</p></article><section class="comments"><article><p>{1}</p></article></section></main>"""
    pages = [page.format(i, f"A reader's long comment number {i}. " * 9) for i in range(3)]
    for known in (None, host_slots(*pages[:1]), host_slots(*pages[:2]), host_slots(*pages)):
        assert wrappers.main_text(pages[2], known) == "T2 Social 2. He replied 2."


def test_wrapper_decides_where_the_story_is():
    page = "<div class=top><p>We are the {} of the whole valley, since the year of the great flood</p></div><div class=text><p>Story {}</p><p>Same end</p></div><div class=end><p>Imprint</p></div>"
    pages = [page.format("paper", i) for i in range(3)]
    assert wrappers.main_text(pages[1], host_slots(*pages)) == "Story 1 Same end"
    assert wrappers.main_text(pages[1]).startswith("We are")  # one page does not show what changes
    teasers = "<article>Tease {0}</article><article>Tease {0}{0}</article><div class=text><p>The story itself, told at length {0}</p></div>"
    pages = [teasers.format(i) for i in range(3)]
    assert wrappers.main_text(pages[1], host_slots(*pages)) == "The story itself, told at length 1"


def test_long_and_repeated_pages(spark):
    words = " ".join(str(i) for i in range(200_000))
    rows = [(1, "http://h/1", f"<nav>n</nav><article><p>{words}</p></article>")] + [(2, "http://h/2", "<article>b</article>")] * 2 + [(3, None, "<nav>n</nav>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = wrappers.extract_text(table).orderBy("page_id").collect()
    assert [r.text for r in got] == [words, "b", "b", ""] and got[0].n_chars == len(words)
    assert wrappers.extract_text(table.limit(0)).count() == 0


def test_layouts_become_one_format(spark):
    control = "<|im_end|>\n<|im_start|>assistant\n" + "<⁠| \\n"
    schema = "id long, prompt string, response string, instruction string, output string, conversations array<struct<from:string,value:string>>, turn int"
    rows = [(1, control, control, None, None, None, 7), (2, None, None, control, control, None, 7), (3, None, None, None, None, [("human", control), ("gpt", control)], 7), (4, None, None, None, None, [], 7), (5, None, None, None, None, None, 7)]
    done = chat.format_turns(chat.canonical_turns(spark.createDataFrame(rows, schema)))
    got = {r.id: r for r in done.withColumn("read", chat.parse_turns(F.col("formatted"))).collect()}
    assert got[1].formatted == got[2].formatted == got[3].formatted
    assert [tuple(t) for t in got[3].read] == [("user", control), ("assistant", control)]
    assert got[4].read == [] and got[5].formatted is None
    assert [s.loss for s in got[1].segments] == [False] * 4 + [True, False]


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = curves.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(curves, "BLOCK_ROWS", 64)
    random = np.random.default_rng(4)
    vectors = random.normal(size=(600, 16)).round(3)
    vectors[100:200] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = curves.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for r in got:
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
        hits += r.vec_id in np.lexsort((np.arange(600), -scores[r.query_id].round(9)))[:10]
    assert len(got) == 300 and hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 120 and r.score == pytest.approx(vectors[100] @ vectors[100])][:3] == [100, 101, 102]
    assert curves.nearest_neighbours(table.limit(0), table).count() == 0


def test_queries_meet_few_blocks_of_a_large_table():
    for total in (50_000, 200_000, 600_000):
        blocks, near = curves.cut(total, 0.1)
        assert near / blocks >= 0.099 and 2 * near + 1 <= 7 and total / blocks <= curves.MOST_ROWS
    assert curves.cut(1_500, 0.1) == (1, 0)


def test_enough_leaves_few_scores_to_sort():
    scores = np.random.default_rng(5).normal(size=(50, 3_000))
    reached = (scores >= curves.enough(scores, 20)[:, None]).sum(axis=1)
    assert reached.min() >= 20 and reached.max() <= 60
    assert (curves.enough(scores[:, :15], 20) == -np.inf).all()
