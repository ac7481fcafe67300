"""Personal data by boosted trees over candidate spans.

Generators propose spans freely: whatever looks like an address, a number or a key, overlapping or
not. Boosted trees judge each by its format and the words before it, and a threshold per kind, set on
held-back candidates, decides. Spans of the four strict kinds are always redacted, and so are numbers
named by a word such as "phone" or "account" before them.

Nobody has marked personal data in the texts. The trees learn from candidates that are certain: those
that pass a strict kind's checks or follow a word such as "password" are personal, those that fail the
checks are not. Phone numbers with a plus sign show what those without one look like. What the trees see leaves the checks out, so they also judge candidates without them.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import saved, table

STRICT = ("email", "ip", "card", "phone")
KINDS = (*STRICT, "secret", "number")

#: Runs are taken whole, matching or not, so that no text makes a pattern start over inside one.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "secret": re.compile(r"[A-Za-z0-9_+/-]{16,}+=*"),
    "number": re.compile(r"\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"),
}
CONTEXT = re.compile(r"(key|token|secret|passw|pwd|login|credential|auth)", re.I)
CONTACT = re.compile(r"(phone|tel|call|fax|mobile|card|account|konto|iban|ssn|passport|mail|contact)", re.I)
#: What stands right before a number that it names.
NAMED = re.compile(r"(?<![a-z])(phone|telephone|tel|telefon|call|fax|mobile|cell|account|acct|konto|iban|ssn|social security|"
                   r"passport)(?![a-z])[^0-9\n]{0,12}$", re.I)
#: Numbers that say when or where on a network, not whose.
IMPERSONAL = re.compile(r"(?:19|20)[0-9]{2}([-/.])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])|[0-9]{1,3}(?:\.[0-9]{1,3}){3}$")
HAS_ANY = re.compile(r"[0-9@]")
PRECISION = 0.98


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def passes(kind: str, span: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in span.split("."))
    digits = "".join(c for c in span if "0" <= c <= "9")
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Proposed spans (kind, start, end) of a text, kind by kind and from left to right."""
    if not HAS_ANY.search(text):
        return
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        for m in pattern.finditer(text):
            if kind in ("email", "ip") and m[1] is None or kind == "secret" and not HAS_ANY.search(m[0]):
                continue
            yield kind, m.start(), m.end()


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of the span and signs in the 24 characters before it. Shares are rounded, so that spans alike are equal."""
    span, before, n = text[start:end], text[max(0, start - 24):start], end - start
    digits, upper = sum("0" <= c <= "9" for c in span), sum("A" <= c <= "Z" for c in span)
    lower = sum("a" <= c <= "z" for c in span)
    counts = [span.count(c) / n for c in set(span)] if n < 200 else [1.0]
    return [float(KINDS.index(kind)), float(min(n, 200)), round(digits / n, 2), round(upper / n, 2), round(lower / n, 2),
            round(-sum(p * math.log2(p) for p in counts), 1), float(min(digits, 200)), round((n - digits - upper - lower) / n, 2),
            float(bool(CONTEXT.search(before))), float(bool(CONTACT.search(before))),
            float(before.rstrip(" \"'")[-1:] in ("=", ":")), float(text[end:end + 1].isalnum())]


def named(text: str, start: int) -> bool:
    return bool(NAMED.search(text[max(0, start - 32):start]))


def certain(text: str, kind: str, start: int, end: int) -> float | None:
    """1 if the span is surely personal, 0 if surely not, None if that can't be told."""
    if kind in STRICT:
        return float(passes(kind, text[start:end]))
    if kind == "secret":
        follows = CONTEXT.search(text[max(0, start - 16):start]) and text[:start].rstrip(" \"'")[-1:] in ("=", ":")
        known = text.startswith(("AKIA", "ghp_", "xox", "eyJ"), start)
        return 1.0 if follows or known else 0.0
    if IMPERSONAL.match(text, start, end):
        return 0.0
    if named(text, start) or text[start - 1:start] == "+" and passes("phone", text[start:end]):
        return 1.0
    return None if any(passes(k, text[start:end]) for k in ("card", "phone")) else 0.0


class Judge:
    """Boosted trees as nested tuples (feature, threshold, left, right), and a threshold per kind."""

    def __init__(self, trees: list, weights: list[float], limits: dict[str, float] | None = None):
        self.trees, self.weights, self.limits = trees, weights, limits or {}

    def chance(self, row: list[float]) -> float:
        margin = 0.0
        for node, weight in zip(self.trees, self.weights):
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            margin += weight * node
        return 1 / (1 + math.exp(-2 * margin))

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Personal spans by start, then kind. Added ones don't overlap strict ones or each other."""
        strict, added = [], []
        for kind, start, end in candidates(text):
            if kind in STRICT:
                if passes(kind, text[start:end]):
                    strict.append((kind, start, end))
            elif kind == "number" and named(text, start) and not IMPERSONAL.match(text, start, end):
                added.append((-1.0, start, end, kind))
            elif kind in self.limits and (chance := self.chance(features(text, kind, start, end))) >= self.limits[kind]:
                added.append((-chance, start, end, kind))
        found, taken = list(strict), []  # taken: disjoint ranges in order
        for _, start, end in sorted(strict, key=lambda s: s[1:]):
            if taken and start < taken[-1][1]:
                taken[-1] = taken[-1][0], max(taken[-1][1], end)
            else:
                taken.append((start, end))
        for _, start, end, kind in sorted(added):
            at = bisect_right(taken, (start, end))
            if (not at or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
                taken.insert(at, (start, end))
                found.append((kind, start, end))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _nested(node):
    """A fitted tree's node as plain tuples."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _nested(node.leftChild()), _nested(node.rightChild())


def learn(docs: DataFrame) -> Judge:
    """Fit the trees on the candidates of all documents, and set the thresholds on those held back.

    Candidates with equal features count as one row with their number as its weight, so what the trees take in
    grows with the different candidates, not with the documents. Without certain candidates of both sorts, only
    strict spans and named numbers will be found.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(kind, features(text, kind, start, end), label, crc32(text.encode("utf-8", "replace")) % 4 == 0)
                     for text in batch["text"] for kind, start, end in candidates(text)
                     if (label := certain(text, kind, start, end)) is not None]
            yield pd.DataFrame(found, columns=["kind", "features", "label", "held"])

    alike = ["kind", "features", "label", "held"]
    found = docs.select("text").where(F.col("text").rlike("[0-9@]")) \
        .mapInPandas(rows, "kind string, features array<double>, label double, held boolean")
    known = saved(found.groupBy(*alike).agg(F.count("*").cast("double").alias("n")).sortWithinPartitions(*alike), "candidates")
    train = known.where("not held").select("label", array_to_vector("features").alias("features"), "n")
    if train.select("label").distinct().count() < 2:
        return Judge([], [])
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1, weightCol="n").fit(train.coalesce(4))
    judge = Judge([_nested(tree._call_java("rootNode")) for tree in model.trees], list(model.treeWeights))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"kind": batch["kind"], "right": batch["label"] * batch["n"], "n": batch["n"],
                                "cell": [math.floor(100 * judge.chance(row)) for row in batch["features"]]})

    cells = known.where("held").mapInPandas(scored, "kind string, right double, n double, cell int") \
        .groupBy("kind", "cell").agg(F.sum("right").alias("right"), F.sum("n").alias("n")).toPandas()
    for kind, own in cells.groupby("kind"):
        own = own.sort_values("cell", ascending=False)
        good = own[(own["right"].cumsum() / own["n"].cumsum() >= PRECISION) & (own["cell"] >= 50)]
        if len(good):
            judge.limits[kind] = good["cell"].min() / 100
    return judge


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def covered(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span, or run of overlapping spans, replaced by its kind in angle brackets."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, judge: Judge | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null texts, other rows and columns stay as they are."""
    judge = judge or learn(docs)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: covered(t, judge.spans(t)), na_action="ignore")

    return docs.withColumn("text", clean("text"))


def find(docs: DataFrame, judge: Judge | None = None) -> DataFrame:
    """Per document (doc_id, text): counts of the strict kinds, a digest of their spans, and all spans.

    Spans are kind:start:end in code points, joined by commas. Null and empty texts have none.
    """
    judge = judge or learn(docs)

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def spans(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = judge.spans(text or "")
            strict = [s for s in found if s[0] in STRICT]
            rows.append([sum(s[0] == kind for s in strict) for kind in STRICT]
                        + [hashlib.sha256(joined(strict).encode()).hexdigest(), joined(found)])
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select("doc_id", spans("text").alias("s")).select("doc_id", "s.*")


def find_table(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the folder."""
    return find(table(spark, folder, "documents"))
