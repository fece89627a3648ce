"""HTML extraction, SentencePiece encoding, vector search and the queries over given tables."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from basketry.llm import queries, sentence_pieces, vector_search
from basketry.llm.html_text import extract_main_text, main_text, text_span

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div id="cookie-notice">We use cookies</div>
{}<section class="comments"><p>A reader's long comment on the matter, which goes on.</p></section>
<aside>More</aside><form><label>Mail</label></form><footer>&copy; 2026</footer><script>var a="</p>";</script></body></html>"""


@pytest.mark.parametrize("body,text", [
    ("<article><h1>Head</h1><p>One &amp; <b>t</b>wo\n x<br>y<p>&eacute;<div class='ad'>Buy</div><p>.</article>",
     "Head\n\nOne & two x y\n\né\n\n."),
    ("<div class=story><p>A first paragraph with quite a few words in it.<p>Short.<ul><li>Item</ul></div>",
     "A first paragraph with quite a few words in it.\n\nShort.\n\nItem"),
    ("<main><!-- <p>no --><p>Text</main>", "Text"),
    ("", ""),
])
def test_main_text_leaves_page_furniture_out(body, text):
    assert main_text(PAGE.format(body)) == text


LONG = "A paragraph of the main text that has quite a few words in it"
LINKS = "<ul><li><a href=1>One source</a><li><a href=2>Another source</a><li><a href=3>A third</a></ul>"


@pytest.mark.parametrize("page,text", [
    # Page builders wrap each block of text in a widget.
    (f"<article><div class='elementor-widget'><h1>Head</h1></div><div class='elementor-widget'><p>{LONG}</div></article>",
     f"Head\n\n{LONG}"),
    (f"<div class='elementor-widget'><p>{LONG}</div><div class='elementor-widget'><p>{LONG}</div>", f"{LONG}\n\n{LONG}"),
    (f"<form action=x><nav>Menu</nav><div class=ad>Buy</div><h1>Head</h1><p>{LONG}</form>", f"Head\n\n{LONG}"),
    (f"<form><div><p>{LONG}</div></form>", LONG),
    (f"<div class='ad-layout'><article><p>{LONG}</article></div>", LONG),
])
def test_elements_around_the_main_text_are_no_furniture(page, text):
    assert main_text(f"<html><body>{page}<div class=comments><p>{LONG * 9}</div></body></html>") == text


@pytest.mark.parametrize("page,text", [
    (f"<main><p>{LONG}<article>Card</article></main>", f"{LONG}\n\nCard"),
    (f"<main><header><h1>Head</h1></header><article><p>{LONG}</article></main>", f"Head\n\n{LONG}"),
    (f"<div><p>{LONG}</div><article>Card</article>", f"{LONG}\n\nCard"),
    (f"<div><p>{LONG}{LINKS}<p>{LONG} too</div>{LINKS}", f"{LONG}\n\nOne source\n\nAnother source\n\nA third\n\n{LONG} too"),
])
def test_no_part_of_the_main_text_is_lost(page, text):
    assert main_text(f"<html><body>{LINKS}{page}</body></html>") == text


def test_window_sums_find_the_text_without_telling_elements(data_root):
    """The given pages give the same text when their article and main elements are plain ones."""
    pages = pq.read_table(os.path.join(data_root, "sf0.01", "pages.parquet"), columns=["html"])["html"].to_pylist()
    plain = [re.sub(r"<(/?)(?:article|main)\b", r"<\1div", html or "") for html in pages]
    assert sum("<article" in (html or "") for html in pages) > 100
    assert [main_text(html) for html in plain] == [main_text(html) for html in pages]


def test_span_by_plain_sums():
    """Surge and dive against a search over all spans of lines that have text."""
    draw = random.Random(9)
    for _ in range(500):
        weights = [draw.choice([0, 0, 5, 12, 30, 90]) for _ in range(draw.randrange(12))]
        windows = {i: sum(weights[i:i + 3]) for i in range(len(weights))}
        least = 40 if any(total >= 40 for total in windows.values()) else 1
        full = [i for i, total in windows.items() if total >= least]
        start, end = text_span(weights)
        if not full:
            assert start == end
            continue
        assert weights[start] and weights[end - 1] and (start == 0 or not weights[start - 1])
        assert end == len(weights) or not any(weights[end:end + 3])
        assert start <= full[0] + 2 and end > full[-1]


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", "<article>" + "<p>long" * 20_000, "x"), (1, None, None, None), (2, "u", "", "x"), (3, "u", "<<p a='>", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.n_chars) for r in found)[::3] == [(1, 0), (3, found[-1].n_chars)]
    assert max(r.n_chars for r in found) == 20_000 * 4 + 19_999 * 2


def texts():
    draw = random.Random(4)
    odd = ["", " ", "   ", "a", "日本語 \U00010348\x00", "-" * 100, "x" * 3000, "a" + " " * 40 + "b", "\n\t\r\n"]
    return odd + ["".join(draw.choices("ab the e-=é\n12日", k=draw.randint(1, 80))) for _ in range(500)]


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    path = queries.piece_model_path()
    rows = [*enumerate(texts()), (None, None)]
    docs = spark.createDataFrame([(*row, "old") for row in rows], "doc_id long, text string, pieces string")
    found = {r.doc_id: r for r in sentence_pieces.decode(sentence_pieces.encode(docs, path), path).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [found[i].pieces for i in range(len(texts()))] == model.encode(texts())
    assert [found[i].decoded for i in range(len(texts()))] == texts()
    assert found[None].pieces is None and found[None].decoded is None
    assert sentence_pieces.encode(docs.limit(0), path).count() == 0


def test_unigram_search_finds_the_best_path():
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "ba": -1.0, "aba": -5.5, "▁a": -3.5}
    vocabulary = sentence_pieces.PieceVocabulary(list(pieces), list(pieces.values()), list(range(1, 8)), [], merges=False)

    def best(text):
        ways = {0: (0.0, ())}
        for end in range(1, len(text) + 1):
            ways[end] = max((ways[start][0] + pieces[text[start:end]], (*ways[start][1], text[start:end]))
                            for start in range(end) if text[start:end] in pieces)
        return ways[len(text)][0]

    draw = random.Random(1)
    words = ["".join(draw.choices("ab", k=draw.randint(1, 12))) for _ in range(100)]
    names = dict(enumerate(pieces, 1))
    for word, ids in zip(words, vocabulary.encode(pa.array(words)).to_pylist()):
        assert "".join(names[i] for i in ids) == "▁" + word
        assert sum(pieces[names[i]] for i in ids) == pytest.approx(best("▁" + word))


def test_search_reaches_its_recall_and_breaks_ties_by_id(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(3000, 16)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] + [1.0] * 15, 1), (5060, [1.0], 1), (5080, [None] * 16, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = vector_search.nearest_by_inner_product(table, "vec_id % 20 = 0").toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(1)
        scores[query] = -np.inf
        want = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len({*want} & {*own.vec_id})
        assert list(own.sort_values("rank").vec_id) == sorted(own.vec_id, key=lambda i: (-scores[i], i))
    assert found.query_id.nunique() == 150 and len(found) == 3000 and hits / 3000 >= 0.9
    few = vector_search.nearest_by_inner_product(table.where("vec_id < 5"), "vec_id = 0")
    assert few.count() == 4 and vector_search.nearest_by_inner_product(table.limit(0), "true").count() == 0


@pytest.mark.parametrize("query", [
    queries.toxicity_severity, queries.lines_dropped, queries.near_duplicate_groups, queries.balanced_shards,
    queries.document_fingerprints, queries.encoded_documents])
def test_every_document_has_one_row(spark, sf0001, query):
    ids = [r.doc_id for r in query(spark, sf0001).select("doc_id").collect()]
    want = [r.doc_id for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id").collect()]
    assert sorted(ids) == sorted(want)
