"""A mix of documents that takes given numbers of words from each source."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.storage import saved

MOST_COPIES = 3            # no document occurs more often in the mix
EXACT_BUDGET = 20_000      # words left over that are fitted exactly
SALTS = 256


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words between ASCII white space; takes the text as binary. Null has none."""
    return pd.Series([len(t.split()) if t is not None else 0 for t in texts], dtype="int64")


def targets(sizes: dict, weights: dict, most: int = MOST_COPIES) -> dict:
    """Share all words among the sources by weight, none above ``most`` times its size.

    What a capped source leaves is shared among the others by weight, until
    none is above its cap.
    """
    left, out, open_sources = float(sum(sizes.values())), {}, set(sizes)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return out | {s: left * weights[s] / weight for s in open_sources}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return out


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come nearest below ``budget``.

    Every size gets its even share first, then the longest documents that fit
    are added until at most 20,000 words are left. Those are fitted by
    bounded-knapsack dynamic programming: a bit set of reachable sums for
    each size, and a walk back from the greatest sum.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64) if total else counts * 0
    left = budget - int((sizes * taken).sum())
    order = np.argsort(-sizes)
    for i in order:
        if left <= EXACT_BUDGET:
            break
        more = min(counts[i] - taken[i], (left - EXACT_BUDGET // 2) // max(sizes[i], 1))
        if more > 0:
            taken[i] += more
            left -= int(more * sizes[i])
    items = []                                   # (size index, copies): copies in powers of two make up any count
    for i in order:
        free, part = int(min(counts[i] - taken[i], left // sizes[i] if sizes[i] else 0)), 1
        while free > 0:
            items.append((i, min(part, free)))
            free, part = free - part, part * 2
    mask, reach = (1 << (left + 1)) - 1, [1]
    for i, copies in items:
        reach.append((reach[-1] | reach[-1] << int(copies * sizes[i])) & mask)
        if reach[-1] >> left & 1:
            break
    at = reach[-1].bit_length() - 1
    for (i, copies), before in zip(reversed(items[:len(reach) - 1]), reversed(reach[:-1])):
        if not before >> at & 1:
            taken[i] += copies
            at -= int(copies * sizes[i])
    return taken


def mix_sources(docs: DataFrame, weights=None, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``size`` counts the words between ASCII white space (null: 0). The
    sources share the words of all documents by weight, up to three times
    their own size. ``weights`` maps the sorted list of sources (null last)
    to weights; by default they weigh 1, 2, 3 and so on in turn. A source is
    taken whole as often as its target allows; documents for the rest are
    fitted by length. ``copies`` is how often the mix holds the document and
    ``taken`` the words of all its copies.

    A seeded hash orders documents of equal length, so reruns agree. Repeated
    rows count as documents of their own. An empty table gives no rows. Extra
    columns are ignored.

    Only one row per source reaches the driver, and one row per source and
    length a task. The order within a length is settled in 256 parts, so a
    hot source full of equal documents is spread over many tasks.
    """
    return _mix(docs, weights, seed, id_column, text_column, source_column).drop("draw")


def take_mix(docs: DataFrame, weights=None, seed: int = 0,
             id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The documents of the mix with all their columns and ``mix_copies``, the times each is to be used.

    Expects one row for each id and text.
    """
    chosen = _mix(docs, weights, seed, id_column, text_column, source_column).where("copies > 0")
    chosen = chosen.select(F.col("draw").alias("mix_key"), F.col("copies").alias("mix_copies"))
    key = F.xxhash64(F.lit(seed), id_column, text_column)
    return docs.join(chosen, key == F.col("mix_key")).drop("mix_key")


def _mix(docs: DataFrame, weights, seed: int, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """The rows of :func:`mix_sources` and the ``draw`` that orders them."""
    sized = saved(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        word_count(F.col(text_column).cast("binary")).alias("size"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("draw")), "sizes")
    lengths = saved(sized.groupBy("source", "size").agg(F.count("*").alias("documents")), "lengths")
    totals = {r.source: r.words for r in lengths.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("words")).collect()}
    names = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    weigh = weights(names) if weights else {s: i % 3 + 1 for i, s in enumerate(names)}
    wanted = targets(totals, weigh)
    schema = "source string, source_size long, target double"
    plan = docs.sparkSession.createDataFrame([(s, totals[s], wanted[s]) for s in names], schema)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        words, target = int(group.source_size.iloc[0]), group.target.iloc[0]
        whole = int(target // words) if words else 0
        extra = fit_budget(group["size"].to_numpy(), group.documents.to_numpy(), round(target - whole * words))
        return group.assign(whole=whole, extra=extra)[["source", "size", "source_size", "target", "whole", "extra"]]

    fitted = saved(
        lengths.join(plan, lengths.source.eqNullSafe(plan.source)).drop(plan.source)
        .groupBy("source").applyInPandas(
            fit, "source string, size long, source_size long, target double, whole long, extra long"), "fitted")

    length = ["source", "size"]
    salted = sized.withColumn("salt", F.pmod("draw", F.lit(SALTS)))
    parts = salted.groupBy(*length, "salt").agg(F.count("*").alias("documents"))
    before = F.sum("documents").over(W.partitionBy(*length).orderBy("salt")) - F.col("documents")
    parts = parts.select(*length, "salt", before.alias("before"))
    parts = parts.join(fitted.withColumnsRenamed({"source": "s", "size": "n"}),
                       F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("n"))).drop("s", "n")
    rank = F.row_number().over(W.partitionBy(*length, "salt").orderBy("draw", "doc_id"))
    ranked = salted.withColumn("rank", rank)
    parts = parts.withColumnsRenamed({"source": "s", "size": "n", "salt": "part"})
    return (
        ranked.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("n"))
                    & (F.col("salt") == F.col("part")))
        .withColumn("copies", F.col("whole") + F.when(F.col("before") + F.col("rank") <= F.col("extra"), 1).otherwise(0))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "draw")
    )
