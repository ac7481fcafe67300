"""Cross-entropy difference against a plain version on invented texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from llm import scoring


def plain_scores(docs, targets):
    texts = [(doc, (text or "").lower().split(), doc in targets) for doc, text in docs]
    vocabulary = len({w for _, words, _ in texts for w in words})

    def loss(at, chosen):
        others = [words for i, (_, words, target) in enumerate(texts) if i != at and (target or not chosen)]
        single, pairs = Counter(w for ws in others for w in ws), Counter(p for ws in others for p in zip(ws, ws[1:]))
        total, words = sum(single.values()), texts[at][1]
        for i, w in enumerate(words):
            p = (single[w] + scoring.UNSEEN) / (total + scoring.UNSEEN * vocabulary)
            if i and single[words[i - 1]]:
                p = scoring.PAIRS * pairs[words[i - 1], w] / single[words[i - 1]] + (1 - scoring.PAIRS) * p
            yield -math.log(p)
    return [(doc, len(words), (sum(loss(i, False)) - sum(loss(i, True))) / max(len(words), 1)) for i, (doc, words, _) in enumerate(texts)]


@pytest.mark.parametrize("bucket,few", [(4_000_000, 4_000_000), (5_000, 0)])
def test_scores_match_a_plain_version(spark, monkeypatch, bucket, few):
    monkeypatch.setattr(scoring, "FEW_TARGETS", few)
    monkeypatch.setattr(scoring, "BUCKET", bucket)
    rnd = random.Random(2)
    docs = [(i, " ".join(rnd.choices("a b c d the The é 漢".split(), k=rnd.randint(0, 12)))) for i in range(40)]
    docs += [(50, None), (51, " \n"), (52, "once only"), (3, docs[3][1]), (3, docs[3][1]), (53, "long " * 20_000)]
    targets = {1, 3, 5, 7, 50, 52, 99}
    got = scoring.score(spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, words string").repartition(3),
                        spark.createDataFrame([(t,) for t in targets] * 2, "doc_id long"))
    found = sorted((r.doc_id, r.n_tokens, r.score) for r in got.collect())
    assert [r[:2] for r in found] == [r[:2] for r in sorted(plain_scores(docs, targets))]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in sorted(plain_scores(docs, targets))])


def test_no_documents_and_no_targets(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.score(none, none.select("doc_id")).count() == 0
    some = spark.createDataFrame([(1, "a b"), (2, "")], none.schema)
    assert len(scoring.score(some, none.select("doc_id")).collect()) == 2
