"""Quality rules: one table of thresholds compiled into a single Spark projection.

All measures come from built-in functions over the whole text. Stop words count in any letter case, and
only texts mostly in other scripts than theirs may go without. A rule bounds the ratio of two
measures; a text is kept when it passes the base limits and every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import BLANK, let, table

#: The most frequent function words of running text in languages of Latin script, in lower case: English, French,
#: German, Spanish, Italian, Portuguese, Dutch, Danish and Norwegian, Swedish, Finnish, Polish, Czech, Hungarian,
#: Romanian, Turkish, Indonesian and Vietnamese.
STOP_WORDS = (
    "a and are as at be but by for from in is it not of on or that the this to was were with "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "als auf aus das dem den der die ein eine er für im ist mit nicht sich sie und von zu "
    "al como con del el es las lo los más no para por se sin su una y "
    "che di è gli i non per più sono "
    "ao com da do dos em mais não o os uma um "
    "het een op te voor met niet zijn "
    "og er det at på som til med ikke av "
    "och att är för inte den ett "
    "ja on ei että se oli mutta myös "
    "w z na się nie do jest że to "
    "je že v s ve pro ale "
    "az és hogy nem egy is "
    "și în cu nu pe care este "
    "ve bir bu için ile da çok "
    "yang dan di ini itu dengan untuk tidak "
    "và là của có không được cho những một các"
).split()

#: (rule, measure, divided by, at least, at most); a limit of None is open.
RULES = (
    ("word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbols_per_word", "n_symbols", "n_words", None, 0.1),
    ("stop_word_share", "n_stop_words", "n_further_words", 0.03, None),
    ("repeated_line_share", "n_dup_lines", "n_lines", None, 0.5),
    ("words_per_line", "n_words", "n_lines", 2.0, None),
)
#: So many words may go without a stop word.
SHORT = 30
WINDOW = 5
#: Letters that the stop words are not written in.
OTHER_SCRIPT = r"[\p{L}\p{M}&&[^\p{IsLatin}]]"


def _repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more in the text."""
    windows = F.arrays_zip(*[F.slice(words, k + 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))) for k in range(WINDOW)])
    hashes = F.transform(windows, lambda w: F.xxhash64(w))

    def covered(order: Column) -> Column:
        same = lambda x, i: (F.get(order, i - 1)["h"] == x["h"]) | (F.get(order, i + 1)["h"] == x["h"])
        found = F.array_sort(F.transform(F.filter(order, lambda x, i: F.coalesce(same(x, i), F.lit(False))),
                                         lambda x: x["i"]))
        return let(found, lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        let(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered)))


def measures(text: Column) -> Column:
    """A struct of counts over the whole text (null counts as empty)."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.when(2 * F.regexp_count(text, F.lit(OTHER_SCRIPT)) > F.length(F.array_join(words, "")), 0)
            .otherwise(F.greatest(F.size(words) - SHORT, F.lit(0))).cast("long").alias("n_further_words"),
            F.size(lines).cast("long").alias("n_lines"))

    words = F.filter(F.split(text, BLANK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(words, lambda w: let(lines, lambda x: counts(w, x)))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def broken_rules(m: Column, rules=RULES) -> Column:
    """Names of the rules that the measures break; a ratio over zero breaks none."""
    def outside(over: str, under: str, low, high) -> Column:
        limits = [m[over] < low * m[under]] * (low is not None) + [m[over] > high * m[under]] * (high is not None)
        return F.array_max(F.array(*limits)) & (m[under] > 0)
    return F.array_compact(F.array(*[F.when(outside(*rule), F.lit(name)) for name, *rule in rules]))


def keep_good(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns. Null and empty texts fail."""
    return docs.where(let(measures(F.col(text)), lambda m: ~base_failed(m) & (F.size(broken_rules(m, rules)) == 0)))


def judge(docs: DataFrame, rules=RULES) -> DataFrame:
    """Per document (doc_id, text): its measures, base_failed, kept and the broken rules.

    Null and empty texts have zero counts and fail; repeated rows are judged one by one; other
    columns of ``docs`` are ignored. An empty table gives no rows.
    """
    rows = docs.select("doc_id", measures(F.col("text")).alias("m"))
    return rows.select("doc_id", "m.*", base_failed(F.col("m")).alias("base_failed"),
                       broken_rules(F.col("m"), rules).alias("broken")) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))


def judge_table(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on every document of the folder."""
    return judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
