"""Quality rules whose thresholds follow the documents of each language and source."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.storage import saved
from tickflow.llm.words import raw_bytes

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 20
FENCE = 3.0                # interquartile ranges beyond the quartiles that still pass
LEAST_DOCUMENTS = 50       # groups with fewer documents use the thresholds of all
# Each measure with the least distance from the quartile that can make a document an outlier.
MEASURES = {"symbol_share": 0.05, "word_length": 2.0, "repeated_lines": 0.3, "repeated_words": 0.1}
COUNTS = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")])


def repeated_words(words: list[bytes]) -> int:
    """Words inside an eight-word window that occurs twice or more in the text, the first one included.

    Windows get exact numbers by doubling: equal words share a number, then
    equal pairs, fours and eights.
    """
    if len(words) <= WINDOW_WORDS:
        return 0
    numbers: dict[bytes, int] = {}
    names = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    step = 1
    while step < WINDOW_WORDS:
        pairs = names[:-step] * (int(names.max()) + 1) + names[step:]
        names = np.unique(pairs, return_inverse=True)[1]
        step *= 2
    twice = np.bincount(names)[names] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(twice)] += twice
    edges[WINDOW_WORDS:WINDOW_WORDS + len(twice)] -= twice
    return int((np.cumsum(edges) > 0).sum())


@F.pandas_udf(COUNTS)
def text_counts(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        raw = raw_bytes(text)
        words = raw.split()
        lines = [line for line in raw.split(b"\n") if line.strip()]
        rows.append((len(words), len(b"".join(words).decode()), len(raw) - len(raw.translate(None, SYMBOLS)),
                     len(lines), len(lines) - len(set(lines)), repeated_words(words)))
    return pd.DataFrame(rows, columns=COUNTS.names)


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    Words lie between ASCII white space. Texts under 20 words (null has none)
    and texts with over 30% of their words in repeated eight-word windows
    fail the base rule. Of the others, a document is kept unless its share of
    symbols, mean word length, share of repeated lines or share of repeated
    words lies above the upper quartile of its language and source by three
    interquartile ranges and a least distance. So a source that is full of
    tables or verse is judged by its own habits, and a uniform group drops
    nobody. Null languages and sources are groups like others. Groups under
    50 documents use the quartiles of all documents. Repeated rows are judged
    alike, and extra columns are ignored.

    Quartiles come from mergeable KLL sketches: each task sketches its rows
    and only the sketches are shuffled, so a hot source is no heavy group.
    """
    counted = saved(docs.select(
        F.col(id_column).alias("doc_id"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"),
        text_counts(text_column).alias("counts")).select("doc_id", "lang", "source", "counts.*"), "counts")
    words = F.col("n_words")
    shares = {"symbol_share": F.col("n_symbols") / F.col("word_chars"), "word_length": F.col("word_chars") / words,
              "repeated_lines": F.col("n_dup_lines") / F.col("n_lines"), "repeated_words": F.col("n_repeat_words") / words}
    judged = counted.withColumn(
        "base_failed", (words < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * words))
    passing = judged.where("not base_failed").select("lang", "source", *(c.alias(n) for n, c in shares.items()))
    sketches = saved(passing.groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *(F.kll_sketch_agg_double(n).alias(n) for n in MEASURES)), "sketches")
    shown = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    if sketches.isEmpty():
        return judged.select(*shown, F.lit(False).alias("kept"))
    quartiles = (0.25, 0.75)
    overall = sketches.agg(*(F.kll_merge_agg_double(n).alias(n) for n in MEASURES)).select(
        *(F.array(*(F.kll_sketch_get_quantile_double(n, F.lit(q)) for q in quartiles)).alias(n) for n in MEASURES)).first()

    def limit(name: str):
        own = F.array(*(F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in quartiles))
        low_high = F.when(F.col("documents") >= LEAST_DOCUMENTS, own).otherwise(F.lit(overall[name]))
        low, high = low_high[0], low_high[1]
        return (high + F.greatest(FENCE * (high - low), F.lit(MEASURES[name]))).alias(f"most_{name}")

    limits = sketches.select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(limit(n) for n in MEASURES))
    within = F.lit(True)
    for name, share in shares.items():
        within = within & (share <= F.col(f"most_{name}"))
    return (
        judged.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
        .select(*shown, F.coalesce(~F.col("base_failed") & within, F.lit(False)).alias("kept"))
    )
