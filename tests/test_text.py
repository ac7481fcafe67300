"""Single-space tokenizing and word counts on hand-built lines."""

from __future__ import annotations

from helpers import write_tables
from tidal.plans import text, udfs

CASES = [("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]),
         ("", [""]), ("  ", []), ("a\tb", ["a\tb"]), ("Mi mi", ["Mi", "mi"]),
         ("é é", ["é", "é"])]


def test_tokens_follow_single_space_rules(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"text_lines": [(i, line) for i, (line, _) in enumerate(CASES)]})
    got = {}
    for r in text.tokenize_lines(spark, folder).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    for i, (_, expected) in enumerate(CASES):
        assert [w for _, w in sorted(got.get(i, []))] == expected
    assert sorted(udfs.udtf_flatmap(spark, folder).collect()) == sorted(text.tokenize_lines(spark, folder).collect())


def test_word_counts_batch_and_running(spark, tmp_path):
    lines = ["salt wind salt", "low salt", "wind low"]
    folder = write_tables(spark, tmp_path, {"text_lines": list(enumerate(lines, 1))})
    assert dict((r.word, r["count"]) for r in text.word_count(spark, folder).collect()) == \
        {"salt": 3, "wind": 2, "low": 2}
    running = [(r.word, r["count"]) for r in text.word_count_running(spark, folder).orderBy("line_id", "pos").collect()]
    assert running == [("salt", 1), ("wind", 1), ("salt", 2), ("low", 1), ("salt", 3), ("wind", 2), ("low", 2)]
    top = text.top_words_approx(spark, folder, k=1).collect()
    assert [(r.word, r.est_count) for r in top] == [("salt", 3)]
    assert [r.line for r in text.labelled_print(spark, folder).collect()][0] == "words> salt wind salt"
