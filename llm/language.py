"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from all learnable texts. The weights are fitted by
follow-the-regularised-leader with elastic-net penalties on a bounded sample per language, and a
temperature makes the scores fit held-back documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.common import saved, table
from llm.text import gram_cells

ORDERS = (1, 2, 3)
BITS = 15
#: At most so many documents per language train the weights.
SAMPLE = 800
UNKNOWN = "und"


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells and unit-length TF-IDF weights of a text."""
    counts = np.bincount(gram_cells(text.lower(), ORDERS, BITS), minlength=1 << BITS)
    cells = np.flatnonzero(counts)
    weights = np.log1p(counts[cells]) * idf[cells]
    return cells, weights / (np.linalg.norm(weights) or 1.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """ln((1 + documents) / (1 + documents with the cell)) + 1 for every cell, over all of ``docs``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[:-1] += np.bincount(gram_cells(text.lower(), ORDERS, BITS), minlength=1 << BITS) > 0
                total[-1] += 1
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    sums = docs.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros((1 << BITS) + 1)
    found[sums["cell"].to_numpy(int)] = sums["n"]
    return np.log((1 + found[-1]) / (1 + found[:-1])) + 1


def follow_leader(rows: list, classes: int, rate=0.5, smooth=1.0, l1=1e-3, l2=1e-3, epochs=3) -> np.ndarray:
    """Weights (class, cell) from (cells, values, class) rows. The last cell is the intercept."""
    z, n = np.zeros((classes, (1 << BITS) + 1)), np.zeros((classes, (1 << BITS) + 1))

    def weights(zi, ni):
        return -np.sign(zi) * np.maximum(np.abs(zi) - l1, 0) / ((smooth + np.sqrt(ni)) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            cells, values, label = rows[k]
            zi, ni = z[:, cells], n[:, cells]
            w = weights(zi, ni)
            error = softmax(w @ values)
            error[label] -= 1
            slope = error[:, None] * values
            z[:, cells] = zi + slope - (np.sqrt(ni + slope ** 2) - np.sqrt(ni)) / rate * w
            n[:, cells] = ni + slope ** 2
    return weights(z, n)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true labels are most likely."""
    tried = np.geomspace(0.05, 20, 61)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


class Model:
    def __init__(self, languages: list[str], idf: np.ndarray, weights: np.ndarray, heat: float = 1.0):
        self.languages, self.idf, self.weights, self.heat = languages, idf, weights, heat

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        cells, values = vector(text, self.idf)
        chances = softmax((self.weights[:, cells] @ values + self.weights[:, -1]) / self.heat)
        return self.languages[int(chances.argmax())], float(chances.max())


def fit(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``docs`` (doc_id, text, lang). Rows without text or language are left out.

    The sample is each language's first ``sample`` documents in an order fixed by a hash of doc_id.
    """
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    idf = inverse_frequencies(docs)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    counts = saved(docs.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    near = docs.join(counts, "lang").where(place * F.col("n") <= F.lit(3 * sample << 30))  # most texts stay where they are
    first = Window.partitionBy("lang").orderBy(place, "doc_id", F.xxhash64("text"))
    drawn = saved(near.withColumn("at", F.row_number().over(first)).where(F.col("at") <= sample), "sample")
    languages = sorted(r["lang"] for r in drawn.select("lang").distinct().collect())
    if not languages:
        return Model([], idf, np.zeros((0, len(idf) + 1)))

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], []
        for batch in batches:
            for text, lang, at in zip(batch["text"], batch["lang"], batch["at"]):
                cells, values = vector(text, idf)
                row = np.append(cells, 1 << BITS), np.append(values, 1.0), languages.index(lang)
                (held if at % 5 == 0 else rows).append(row)
        weights = follow_leader(rows, len(languages))
        scores = np.array([weights[:, cells] @ values for cells, values, _ in held or rows])
        heat = temperature(scores, np.array([label for *_, label in held or rows]))
        yield pd.DataFrame({"weights": [weights.astype("<f8").tobytes()], "heat": [heat]})

    fitted = drawn.orderBy("at", "lang").coalesce(1).mapInPandas(train, "weights binary, heat double").first()
    return Model(languages, idf, np.frombuffer(fitted["weights"], "<f8").reshape(len(languages), -1), fitted["heat"])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred and score; these replace columns of the same name.

    A null text and one without a letter are ``und`` with score 0. Whole texts are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 ** BITS weights per language

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return docs.withColumn("_guess", guess("text")).withColumns(
        {"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}).drop("_guess")


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def identify_table(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = fit(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
