"""Corpus operators on small rows, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm import extraction, language, mixing, nearest, overlap, packing, privacy, quality, scoring, sharding

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river of stone and light in a quiet valley that was green with old trees by water".split()


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Prose with copies, near copies, odd rows and a source that holds most of them."""
    found = [(i, prose(i), "en", "big" if i % 3 else f"s{i % 5}", 0) for i in range(60)]
    found += [(100 + i, prose(1, 200), "en", "big", 0) for i in range(4)]
    found += [(110, prose(1, 200) + " ending", "en", None, 0), (111, prose(1, 200).upper(), None, "big", 0)]
    return found + [(200, None, None, None, None), (201, "", "en", "big", 0), (202, " \n\t", "en", "big", 0),
                    (203, "one two", "en", "s1", 0), (204, "One two", "en", "s1", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def shingle_sets(rows):
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    return sets


def test_near_duplicates_match_brute_force(docs, rows, none):
    sets = shingle_sets(rows)
    low = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
        if all(low[low[d]] == low[d] for d in low):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.link(docs.withColumn("component", F.lit(1))).collect()}
    assert got == {doc: (len(sets[doc]), low[doc]) for doc in sets}
    assert {r.doc_id for r in overlap.keep_one(docs).collect()} == {doc for doc in low if low[doc] == doc}
    assert overlap.link(none).count() == 0


def test_near_duplicates_at_other_limits(spark):
    words = [f"w{k}" for k in range(100)]
    changed = [w if k not in (30, 70) else "new" for k, w in enumerate(words)]
    further = [w if k not in (20, 50, 80) else "new" for k, w in enumerate(words)]
    pair = spark.createDataFrame([(k, " ".join(t), None, "s", 0) for k, t in enumerate((words, changed, further))], DOCS)
    assert overlap.keep_one(pair).count() == 3
    assert {r.doc_id for r in overlap.keep_one(pair, length=5, percent=80).collect()} == {0, 2}
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, pair, "").collect()} == {0, 2}
    assert overlap.bands_for(85) == 58 and overlap.bands_for(80) > 58


def test_signature_tree_finds_every_link():
    rng = np.random.default_rng(0)
    base = [rng.integers(1 << 60, size=n).astype(np.uint64) for n in (30, 100, 400)]
    sets = []
    for own in base * 30:
        kept = own[rng.random(len(own)) > rng.choice([0.02, 0.1])]
        sets.append(np.unique(np.r_[kept, rng.integers(1 << 60, size=3).astype(np.uint64)]))
    def groups(pairs):
        root = list(range(len(sets)))
        for a, b in pairs:
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
        return {frozenset(k for k in range(len(sets)) if root[k] == r) for r in root}
    links = [(a, b) for a in range(len(sets)) for b in range(a) if overlap.enough(
        len(np.intersect1d(sets[a], sets[b])), len(sets[a]) + len(sets[b]))]
    assert groups(overlap.spanning_links(sets)) == groups(links)


def test_quality_measures(spark, none):
    line = "the cat and the dog sat by a tree"
    cases = [(1, f"{line}\n{line}\nnot a | line"), (2, None), (3, ""), (4, prose(1)), (5, "a b c d e " * 9),
             (6, prose(2, 3000)), (7, " ".join(f"{w} |" for w in prose(3).split()))]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(cases, "doc_id long, text string")).collect()}
    for doc, text in cases:
        words, repeated = (text or "").split(), set()
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        for k, window in enumerate(windows):
            if windows.count(window) > 1 if len(windows) < 200 else window in set(windows[:k]) | set(windows[k + 1:]):
                repeated |= set(range(k, k + 5))
        assert (got[doc].n_words, got[doc].word_chars, got[doc].n_repeat_words) == \
            (len(words), sum(map(len, words)), len(repeated)), doc
    assert (got[1].n_dup_lines, got[1].n_symbols) == (1, 1)
    assert [doc for doc, _ in cases if got[doc].kept] == [4, 6]
    assert quality.judge(none).count() == 0


def test_clean_texts_of_any_script_are_kept(spark):
    russian = ("Утром старый рыбак вышел к реке и долго смотрел на тёмную воду. Ветер гнал по небу низкие облака, а за лесом "
               "уже слышался далёкий гром. Он проверил сети, сложил вёсла в лодку, закурил трубку и решил подождать, пока "
               "гроза пройдёт стороной.")
    dutch = ("Vroeg in de ochtend liep een oude visser naar het water. Hij keek lang naar de lucht en dacht dat het zou gaan "
             "regenen. Toch nam hij zijn boot, legde het net erin en wachtte tot de wind ging liggen voor hij vertrok.")
    texts = [russian, prose(4).upper(), dutch, " ".join(f"{k}{k * k}" for k in range(10, 60))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in quality.keep_good(rows).collect()} == {0, 1, 2}


def test_packing_keeps_every_id(docs, rows, none):
    path = packing.default_tokenizer()
    long_text = prose(9, 6000) + " <|ENDOFTEXT|> ΣΑΣ é. it's 1.5, 中文..."
    more = docs.union(docs.sparkSession.createDataFrame([(300, long_text, None, None, 0)], DOCS))
    pieces = packing.pack(more, path).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    for doc, text, *_ in [*rows, (300, long_text)]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n & (n - 1) == 0 or packing.WINDOW - packing.PADDING <= n <= packing.WINDOW for n in sequences.values())
    assert packing.pack(none, path).count() == 0


def test_best_fit_takes_the_tightest_window():
    tree = packing.OpenWindows(2048)
    for room, at in ((100, 0), (300, 1), (200, 2), (2047, 3)):
        tree.put(room, at)
    assert [tree.take(n) for n in (150, 150, 301, 101)] == [(200, 2), (300, 1), (2047, 3), None]


def test_shards_are_even_and_numbered(spark, tmp_path, none):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 97).cast("int")).alias("text"))
    got = sharding.place(many, str(tmp_path / "map")).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and sizes.max() - sizes.min() < 0.01 * sizes.mean() + 202
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    row = got[got.doc_id == 5].iloc[0]
    assert (row["size"], row["text_crc32"]) == (18, crc32(("é" * 5).encode()))
    loads = {slot: 10 for slot in range(96)}
    before = sharding.deal(loads, 3, 96)
    after = sharding.rebalance(before, loads, 4)
    assert {s for old, s in zip(before, after) if old != s} == {3} and after.count(3) in (23, 24, 25)
    assert sharding.place(none, str(tmp_path / "none")).count() == 0


def test_a_grown_table_keeps_its_slot_map(spark, tmp_path):
    path = str(tmp_path / "map")
    table = lambda n: spark.range(n).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"))
    old = {r.doc_id: r.shard for r in sharding.place(table(3000), path).collect()}
    new = sharding.place(table(3300), path).toPandas()
    moved = sum(old[doc] != shard for doc, shard in zip(new["doc_id"], new["shard"]) if doc in old)
    sizes = new.groupby("shard")["size"].sum()
    assert moved < 0.2 * len(old) and sizes.max() - sizes.min() < 0.05 * sizes.mean() + 202
    assert sharding.newest_map(spark, path)[0] == 2


def test_mix_meets_targets(spark, none):
    rows = [(i, "w " * (1 + i % 9), None, None if i % 7 == 0 else f"s{i % 3}" if i % 2 else "s0", 0) for i in range(4000)]
    got = mixing.copies(spark.createDataFrame(rows, DOCS), mixing.word_count(F.col("text"))).toPandas()
    own = got.assign(taken=got["copies"] * got["size"]).groupby(["source_size", "target"])["taken"].sum()
    assert len(own) == 4 and got["copies"].max() <= 2
    assert all(abs(taken - target) <= 9 and target <= 2 * size for (size, target), taken in own.items())
    assert abs(sum(target for _, target in own.index) - 1.5 * got["size"].sum()) < 1
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"] and mixed.count() == got["copies"].sum()
    assert mixing.copies(none, mixing.word_count(F.col("text"))).count() == 0


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 16)).round(3)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0, 2.0])]
    got = nearest.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    found = got.toPandas().sort_values(["query_id", "rank"]).groupby("query_id")["vec_id"].agg(list)
    exact, hits = vectors.astype(np.float32).astype(float), 0
    for query in range(0, 600, 20):
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != query][:20]
        hits += len(set(order) & set(found[query]))
        assert len(found[query]) == 20
    assert set(found.index) == set(range(0, 600, 20)) and hits >= 0.9 * 600


def test_main_text():
    page = ("<html><head><title>t</title><style>p{}</style></head><body><header>top</header><nav><a href=x>menu</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>First   long\nline of text.<p>Second <b>one"
            "</b>, 1 < 2.<script>var a='<p>no</p>'</script></article><div id=comments><p>Nice!</p></div><footer>end</footer>")
    assert extraction.main_text(page) == "A & B\nFirst long line of text.\nSecond one, 1 < 2."
    assert [extraction.main_text(t) for t in (None, "", "<p></p>", "just text")] == ["", "", "", "just text"]


def test_main_text_inside_a_form_or_layout_container():
    article = "".join(f"<p>{prose(k)}</p>" for k in range(4))
    text = "\n".join(prose(k) for k in range(4))
    for start, end in (("<form action=x>", "</form>"), ("<div class='has-sidebar'>", "</div>"),
                       ("<form><div class='page with-banner'>", "</div></form>"), ("<div id=modal><main>", "</main></div>")):
        page = f"<body><nav><a href=x>menu</a></nav>{start}<div>{article}</div><div class=share>Share this</div>{end}<footer>end</footer>"
        assert extraction.main_text(page) == text, start
    replies = "".join(f"<div><p>{prose(k, 30)}</p></div>" for k in range(20, 40))
    assert extraction.main_text(f"<div>{article}</div><div id=comments>{replies}</div>") == text


def test_language_on_held_out_texts(spark, none):
    letters = {"aa": "abcde ", "bb": "xyzuv "}
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(letters[lang]) for _ in range(80)), lang, None, 0) for i in range(60) for lang in letters]
    model = language.fit(spark.createDataFrame(rows[:80], DOCS))
    odd = [(200, None, "aa", None, 0), (201, "12 !", "aa", None, 0)]
    got = language.identify(spark.createDataFrame(rows[80:] + odd, DOCS), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 200 else "und") and 0 <= r.score <= 1 for r in got)
    assert language.fit(none).predict("text") == ("und", 0.0)


def test_target_texts_score_higher(spark, docs):
    rows = [(i, prose(i) if i % 2 else "zq xj " * 30, None, None, 0) for i in range(40)]
    ids = spark.createDataFrame([(i,) for i in range(1, 21, 2)], "doc_id long")
    got = {r.doc_id: r.score for r in scoring.score(spark.createDataFrame(rows + [(99, None, None, None, 0)], DOCS), ids).collect()}
    assert min(got[i] for i in range(21, 40, 2)) > max(got[i] for i in range(20, 40, 2)) and got[99] == 0


def test_scores_tell_words_of_any_script_apart(spark):
    latin = [(i, prose(i), None, None, 0) for i in range(300)]
    topics = "река камень свет долина вода".split(), "налог закон рынок банк товар".split()
    rows = latin + [(1000 + i, " ".join(random.Random(i).choices(topics[i % 2], k=40)), None, None, 0) for i in range(40)]
    ids = spark.createDataFrame([(1000 + i,) for i in range(0, 20, 2)], "doc_id long")
    got = scoring.score(spark.createDataFrame(rows + rows[-1:], DOCS), ids).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == 341 and all(r.n_tokens == 40 for r in got if r.doc_id >= 1000)
    assert min(scores[1000 + i] for i in range(20, 40, 2)) > 1 > -0.1 > max(scores[1000 + i] for i in range(21, 40, 2))


def test_every_target_text_is_counted(spark):
    many = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    assert scoring.marked(many, many.where("doc_id > 0")).where("target").count() == 24_999


def test_personal_data(spark, none):
    # Addresses, numbers and keys made up for this test.
    text = "Mail bob.x@mail.example.com or +1 (555) 555-0100, card 4111 1111 1111 1111, host 10.0.0.1 not 10.0.0.999."
    docs = spark.createDataFrame([(1, text, None, None, 0), (2, None, None, None, 0), (3, prose(1), None, None, 0)], DOCS)
    got = {r.doc_id: r for r in privacy.find(docs).collect()}
    assert [got[1][k] for k in ("n_email", "n_ip", "n_card", "n_phone")] == [1, 1, 1, 1]
    assert got[2].spans == got[3].spans == ""
    clean = {r.doc_id: r.text for r in privacy.redact(docs).collect()}
    assert clean[2] is None and clean[3] == prose(1)
    assert "<EMAIL>" in clean[1] and "4111" not in clean[1] and "10.0.0.999" in clean[1]
    assert privacy.find(none).count() == 0


def test_numbers_without_a_plus_sign_are_redacted(spark):
    # Phone, account and other numbers made up for this test.
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    known = [f"{prose(i, 9)} +1 ({digits(3)}) 555-{digits(4)} {prose(i, 9)} {digits(20)} {prose(i, 5)}" for i in range(300)]
    new = ["we met at 1 (555) 555-0142 then", "ssn: 078-05-1120", "Account no. 12345678", "on 2024-05-17 12:30 it was 12345678901234567890"]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(known + new)], DOCS)
    clean = {r.doc_id: r.text for r in privacy.redact(docs).collect()}
    assert [clean[300 + i] for i in range(4)] == ["we met at <NUMBER> then", "ssn: <NUMBER>", "Account no. <NUMBER>", new[3]]


def test_personal_data_is_learned_from_every_document(spark):
    # Numbers and a password made up for this test; only one document of many has what is surely personal.
    text = F.when(F.col("id") == 7, "password=Zk81mQ0x77Lp42Vw9").otherwise("1234567")
    judge = privacy.learn(spark.range(100_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert judge.trees


def test_pipeline_runs(spark, docs, tmp_path):
    folder = os.path.join(str(tmp_path), "tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "ids", "sequence_id"} <= set(pieces.columns) and pieces.count() > 0
