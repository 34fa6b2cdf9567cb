import base64
import hashlib
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from oracle import assert_same, duck

from martwright.llm import page_text, web_archive

# pages made up to show what is and is not main text
PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{}</style></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site and you should agree to all of them.</p></div>
%s<h1>Fish &amp; chips</h1><p>A <b>wor</b>ld of\n  fried&nbsp;food: 1 &lt; 2.<br>Next line</p>
<script>var t = "</p> not text";</script><div class="ad">Buy now, the best offer of the whole year</div>
<ul><li>first point of the list<li>second point of the list</ul><form>Your name <input></form><p>The end of it all.</p>%s
<section id="comments"><p>A reader says that this was not a good article at all.</p></section>
<footer>&copy; nobody</footer></body></html>"""
TEXT = "Fish & chips A world of fried food: 1 < 2. Next line first point of the list second point of the list The end of it all."


@pytest.mark.parametrize("marks", [("<article>", "</article>"), ("", ""), ("<main><header>", "</header></main>")])
def test_main_text_without_the_rest_of_the_page(marks):
    assert page_text.main_text(PAGE % marks, page_text.Weights()) == TEXT
    assert page_text.main_text(PAGE % marks, page_text.learn_weights([PAGE % ("<article>", "</article>")] * 3)) == TEXT


@pytest.mark.parametrize("wrapper", ['div class="layout has-sidebar"', 'div class="ad-free"', 'div id="search-page"', "form"])
@pytest.mark.parametrize("label", ["article", "div"])
def test_a_wrapper_around_the_text_is_not_left_out(wrapper, label):
    story = "<p>" + "A long story about fish. " * 20 + "</p>"
    page = (f'<body><nav><a>Home</a></nav><{wrapper}><div class="no-sidebar"><{label}>{story}<div class="ad">Buy now</div>'
            f'{story}</{label}></div></{wrapper.split()[0]}><footer>nobody</footer></body>')
    assert page_text.main_text(page, page_text.Weights()) == " ".join(["A long story about fish."] * 40)


@pytest.mark.parametrize("around", ['<section id="comments">%s</section>', "<div>%s</div>", "<aside>%s</aside>"])
def test_articles_beside_the_main_text_do_not_label_the_page(around):
    """The main text of this made-up page is in a plain element, and only short remarks are articles."""
    story = "A long story about fish. " * 20
    page = f"<body><div><p>{story}</p></div>{around % ('<article><p>So true.</p></article>' * 3)}</body>"
    assert page_text.main_text(page, page_text.Weights()).startswith(story.strip())


def test_weights_come_from_labelled_pages():
    learned = page_text.learn_weights([PAGE % ("<article>", "</article>")])
    assert learned.word > 0 and max(learned.tags.values()) < 0 and learned.tags["a"] < learned.tags["p"]
    assert page_text.learn_weights(["<p>unlabelled</p>"]) == page_text.Weights()


@pytest.mark.parametrize("page", ["", "   ", "<", "<p", "<!-- never closed", "<script>x", "</p></div>", "<nav><li>x</li></nav>"])
def test_broken_or_empty_pages(page):
    assert page_text.main_text(page, page_text.Weights()) in ("", "<", "<p")


def test_region_found_without_labels_is_the_labelled_one(spark, sf_mid):
    pages = [r.html for r in spark.read.parquet(f"{sf_mid}/pages.parquet").collect()]
    weights = page_text.learn_weights(pages[::2])
    same = [page_text.main_text(p.replace("<article>", "").replace("</article>", ""), weights) == page_text.main_text(p, weights)
            for p in pages[1::2]]
    assert sum(same) > 0.95 * len(same)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<li>", "<a>", "one", "two words", "three more words"]), max_size=14))
def test_the_scan_finds_the_best_of_all_stretches(parts):
    weights = page_text.Weights(0.7, {"p": -0.2, "li": -1.5, "a": -0.9})
    scores = [weights.tags[part.strip("</>")] if part[0] == "<" else 0.7 * len(part.split()) for part in parts]
    best = max((sum(scores[a:b]) for a in range(len(parts)) for b in range(a, len(parts) + 1)), default=0)
    got = page_text.main_text(" ".join(parts), weights)
    texts = {" ".join(" ".join(p for p in parts[a:b] if p[0] != "<").split())
             for a in range(len(parts)) for b in range(a, len(parts) + 1) if sum(scores[a:b]) > best - 1e-9}
    assert got in texts if best > 0 else got == ""


@pytest.mark.parametrize("markup", ['<a title="', "<a ", "<![CDATA[>", "<!", "</", "<div>"])
def test_a_megabyte_of_unclosed_markup_takes_no_longer_than_text(markup):
    began = time.process_time()
    page_text.main_text("<p>Some words to begin with.</p>" + markup * (1_000_000 // len(markup)), page_text.Weights())
    assert time.process_time() - began < 5


@pytest.fixture(scope="module")
def odd_pages(spark):
    rows = [(1, "u1", None), (2, None, ""), (3, "u\r\nx", "same"), (4, "u", "same"), (5, "u", "S" * 300_000), (4, "u", "same"),
            (None, "u", "no id")]
    found = spark.createDataFrame(rows, "page_id long, url string, html string")
    return found.selectExpr("*", "'kept' AS text", "'kept' AS digest", "1 AS payload")


def test_page_text_of_odd_rows(odd_pages):
    got = page_text.extract_text(odd_pages, page_text.learn(odd_pages))
    assert got.columns == [*odd_pages.columns, "text_"]
    assert [r.text_ for r in got.collect()][:4] == ["", "", "same", "same"]
    assert page_text.extract_text(odd_pages.limit(0), page_text.Weights()).count() == 0


def archive(spark, pages, tmp_path, **options):
    path = str(tmp_path / "archive")
    web_archive.write_archive(pages, path, **options)
    return web_archive.read_archive(spark, path), spark.read.parquet(f"{path}/payloads")


def test_archive_matches_reference_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        got = web_archive.archived_pages(spark, folder)
        assert_same(got.drop("payload_digest"), duck(folder), web_archive.PAGE_RECORDS_SQL)


def test_records_are_rebuilt_exactly_and_payloads_stored_once(spark, odd_pages, tmp_path):
    records, payloads = archive(spark, odd_pages, tmp_path)
    rows = records.collect()
    assert payloads.count() == 4 and len(rows) == 7
    texts = {1: b"", 2: b"", 3: b"same", 4: b"same", 5: b"S" * 300_000, None: b"no id"}
    for r in rows:
        data = texts[r.page_id]
        assert bytes(r.payload) == data and r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        assert body == data + b"\r\n\r\n" and f"Content-Length: {len(data)}".encode() in head.split(b"\r\n")
    assert {(r.page_id, r.record_type, r.refers_to) for r in rows} == {
        (1, "response", None), (2, "revisit", 1), (3, "response", None), (4, "revisit", 3), (5, "response", None),
        (None, "response", None)}


def test_small_payloads_are_always_responses(spark, odd_pages, tmp_path):
    records, _ = archive(spark, odd_pages, tmp_path, min_revisit_bytes=5)
    assert {r.record_type for r in records.collect()} == {"response"}


def test_a_damaged_payload_fails_the_read(spark, odd_pages, tmp_path):
    _, payloads = archive(spark, odd_pages, tmp_path)
    damaged = str(tmp_path / "damaged")
    spark.read.parquet(str(tmp_path / "archive/records")).write.parquet(f"{damaged}/records")
    payloads.selectExpr("digest", "encode('x', 'UTF-8') AS payload").write.parquet(f"{damaged}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_archive(spark, damaged).collect()


def test_empty_archive(spark, odd_pages, tmp_path):
    records, _ = archive(spark, odd_pages.limit(0), tmp_path)
    assert records.count() == 0
