"""Texts that once stopped a job or lost part of their result."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from llm import extraction, language, mixing, packing, privacy

WORDS = "<p>" + "Plain words of the story go on here, and on. " * 6 + "</p>"
PAGE = "<body><div class='site-nav'><a href=/>Home</a></div>{}<div class=footer>All rights</div><ul class=comment-list><li>Nice!</li></ul></body>"


@pytest.mark.parametrize("page,kept", [
    ("<h1>Title</h1><div>{0}{0}</div>", ["Title"]),
    ("<div><h2 id='Social_impact'>Impact</h2>{0}{0}</div>", ["Impact"]),
    ("<div><section class='related-work'><p>Others did so before.</p></section>{0}{0}</div>", ["Others did so before."]),
    ("<article><section>{0}{0}</section><section><h2>Two</h2><p>Short.</p></section></article>", ["Two", "Short."]),
    ("<div><div>{0}{0}</div><ul><li>One</li><li>Two</li></ul></div>", ["One", "Two"])])
def test_all_of_an_article_is_kept_and_nothing_else(page, kept):
    lines = extraction.main_text(PAGE.format(page.format(WORDS))).split("\n")
    assert [line for line in lines if not line.startswith("Plain words")] == kept and len(lines) == len(kept) + 2


@pytest.mark.parametrize("html", ["<b" * 500_000, "<b" * 500_000 + ">", '<a "' * 250_000, "<p class='" + "nav-" * 250_000 + "x'>"])
def test_broken_markup_takes_no_time(html):
    start = time.process_time()
    extraction.main_text(html)
    assert time.process_time() - start < 2


def test_many_numbers_in_one_text_take_time_in_proportion():
    judge = privacy.Judge([], [])
    text = "tel 555 123 4567, a@b.org; " * 20_000  # invented
    start = time.process_time()
    spans = judge.spans(text)
    assert len(spans) == 40_000 and time.process_time() - start < 20
    assert all(a[2] <= b[1] for a, b in zip(spans, spans[1:]))


def test_a_text_of_number_signs_has_no_language(spark):
    docs = spark.createDataFrame([(i, ("der Hund ", "the dog ")[i % 2] * 9, ("de", "en")[i % 2]) for i in range(60)],
                                 "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert model.predict("½ ² 3 _ ,") == ("und", 0.0) and model.predict("the dog")[0] == "en"


def test_accents_on_capitals_are_encoded_as_by_the_tokenizer():
    encoder = packing.Encoder(packing.default_tokenizer())
    texts = ["H̱ T̈a", "Ρ̓ ᾌ x", "W̊", "É É plain Words"]
    assert encoder(texts) == [encoder.encode(text).tobytes() for text in texts]


def test_sources_without_words_are_mixed(spark):
    rows = [(1, None, "a"), (2, " ", "a"), (3, "one two", "b"), (3, "one two", "b"), (4, "three", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"key": F.lit(1), "size": F.lit("own"), "_copy": F.lit(2)})
    counts = mixing.copies(docs, mixing.word_count(F.col("text"))).collect()
    assert len(counts) == 6 and all(r.copies == 0 for r in counts if r.doc_id < 3)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = {}
    for row in mixed.collect():
        taken[row.doc_id] = taken.get(row.doc_id, 0) + 1
    expected = {}
    for row in counts:
        expected[row.doc_id] = expected.get(row.doc_id, 0) + row.copies
    assert taken == {doc: n for doc, n in expected.items() if n}
    assert mixing.mix(docs.limit(0)).count() == 0
