"""Documents drawn with a preference for texts that resemble a target collection."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.storage import saved
from tickflow.llm.words import raw_bytes

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SENTINEL = b"\n"                # no word holds it, so none crosses two texts
BLOCK_BYTES = 2_000_000         # texts searched in one pass: bounds memory, not results
BUCKETS = 10_000
LEAST_WORDS = 20
WEIGHT = T.StructType([T.StructField(n, T.LongType()) for n in ("n_features", "weight", "n_words")])


def text_blocks(texts: pd.Series) -> Iterator[list[bytes]]:
    """The texts in UTF-8 with A-Z in lower case, in lists of about 2 MB."""
    block, size = [], 0
    for text in texts:
        block.append(raw_bytes(text).lower())
        size += len(block[-1])
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def feature_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run of 1 to ``longest`` words, and the number of words of each text.

    The texts are joined, so that one search finds the words of all of them.
    A run belongs to a text if its first and last word do. Its bucket is the
    checksum of its words, joined by a space, modulo ``buckets``.
    """
    joined = SENTINEL.join(texts)
    found = [(m.group(), m.start()) for m in WORD.finditer(joined)]
    words = [w for w, _ in found]
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(ends, np.fromiter((at for _, at in found), np.int64, len(found)), side="right")
    sums = np.fromiter(map(crc32, words), np.int64, len(words))
    places, owners = [sums % buckets], [owner]
    following = [b" " + w for w in words] if longest > 1 else []
    for length in range(2, longest + 1):
        sums = np.fromiter(map(crc32, following[length - 1:], sums.tolist()), np.int64, max(0, len(words) - length + 1))
        inside = owner[:len(sums)] == owner[length - 1:]
        places.append(sums[inside] % buckets)
        owners.append(owner[:len(sums)][inside])
    return np.concatenate(places), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def feature_counts(texts: DataFrame, text_column: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. One row per bucket and task is shuffled."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in text_blocks(batch["text"]):
                total += np.bincount(feature_buckets(block, longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "features": total[held]})

    counted = texts.select(F.col(text_column).alias("text")).mapInPandas(count, "bucket long, features long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        out[row.bucket] = row.features
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share of the target to that of the corpus."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((int(b) + 1) * s / ((int(a) + 1) * t))) for a, b in zip(corpus, target)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024,
             id_column: str = "doc_id", text_column: str = "text", target_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words``.

    Features are the runs of 1 to ``longest`` words, hashed into ``buckets``.
    A document's ``weight`` is the mean log ratio of its features' shares in
    the target and in all documents, in thousandths, rounded down; without
    features it is 0. ``score`` adds seeded Gumbel noise, so taking the
    highest scores draws documents without replacement in proportion to
    their ratio. Of the documents with at least 20 words, ``percent`` of a
    hundred are drawn and get a ``rank`` from 1; equal scores are ranked by
    ``doc_id``. The others have a null rank.

    Words are runs of letters a-z, digits and characters beyond ASCII; only
    A-Z are put in lower case. A null text has no words and a null id draws
    its noise like an empty one. Repeated rows are documents of their own. An
    empty table gives no rows, an empty target favours rare features. Extra
    columns are ignored.

    All texts are read twice, once to count features and once to weigh the
    documents, and never shuffled. The driver gets one row for each bucket
    and one for each distinct score, which lie within some tens of thousands.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        feature_counts(docs, text_column, longest, buckets), feature_counts(target, target_column, longest, buckets)))

    @F.pandas_udf(WEIGHT)
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for block in text_blocks(texts):
            places, owner, words = feature_buckets(block, longest, buckets)
            features = np.bincount(owner, minlength=len(block))
            gained = np.zeros(len(block), np.int64)
            np.add.at(gained, owner, gains.value[places])
            parts.append(pd.DataFrame({"n_features": features, "weight": gained // np.maximum(features, 1), "n_words": words}))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=WEIGHT.names, dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = saved(
        docs.select(F.col(id_column).alias("doc_id"), weigh(text_column).alias("w"), F.floor(-1000 * F.log(-F.log(uniform))).alias("noise"))
        .select("doc_id", "w.*", (F.col("w.weight") + F.col("noise")).alias("score")), "scores")
    return _ranked(scored, percent)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Rank the highest scores without a global sort: by the documents above each score, then inside the score."""
    able = F.col("n_words") >= LEAST_WORDS
    levels = sorted(((r.score, r.documents) for r in scored.where(able).groupBy("score").agg(
        F.count("*").alias("documents")).collect()), reverse=True)
    wanted, above, lines = sum(n for _, n in levels) * percent // 100, 0, []
    for score, documents in levels:
        if above >= wanted:
            break
        lines.append((score, above))
        above += documents
    shown = ("doc_id", "n_features", "weight", "score")
    if not lines:
        return scored.select(*shown, F.lit(None).cast("long").alias("rank"), "n_words")
    drawn = able & (F.col("score") >= lines[-1][0])
    before = scored.sparkSession.createDataFrame(lines, "score long, before long")
    place = F.col("before") + F.row_number().over(W.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(drawn).join(F.broadcast(before), "score").withColumn("rank", place)
    return scored.where(~drawn).select(*shown, F.lit(None).cast("long").alias("rank"), "n_words").union(
        ranked.select(*shown, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"), "n_words"))
