"""Near-duplicate documents by weighted MinHash signatures made of darts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.keyfilter import in_filter, key_filter, keys_in_filter, split_rows
from tickflow.llm.linking import element_counts, linked_classes, with_shared
from tickflow.llm.storage import passing_tables, saved
from tickflow.llm.words import GOLDEN, ODD, mix, numbered, plain_words, window_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 28, 6      # a pair of similarity 0.8 shares a band with probability 0.9998
BLOCK_CELLS, BLOCK_SETS = 500_000, 1_000     # sets hashed together: bounds memory, not results


def shingle_cells(text: str | None) -> np.ndarray:
    """The text as a weighted set: a cell for each occurrence of each five-word shingle.

    The weight of a shingle is how often it occurs; its cells are numbered
    from 0, so the plain Jaccard similarity of two cell sets is the weighted
    one of the texts.
    """
    shingles = window_hashes(word_hashes(plain_words(text)), SHINGLE_WORDS)
    return numbered(shingles) if len(shingles) else shingles


def dart_signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """A signature of ``size`` coordinates for each non-empty set, as a matrix.

    Two sets agree in each coordinate with their Jaccard similarity. Darts
    hit every cell at ranks that follow from its hash alone, on average one
    for each unit of rank, and each dart falls on one coordinate. A
    coordinate keeps its earliest dart. Ranks are followed just far enough
    to give every coordinate of the set a dart, so large sets throw few
    darts for each cell and small sets many.
    """
    lengths = np.array([len(s) for s in sets])
    throw, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
    reach = size * (math.log(size) + 3) / lengths
    signatures, earliest = np.zeros(len(sets) * size, np.uint64), np.full(len(sets) * size, np.inf)
    rank = np.zeros(len(throw))
    while len(throw):
        throw = (throw ^ (throw >> np.uint64(32))) * ODD + GOLDEN
        rank = rank - np.log(((throw >> np.uint64(24)) + np.uint64(1)) * 2.0 ** -40)
        near = rank <= reach[owner]
        throw, rank, owner = throw[near], rank[near], owner[near]
        coordinate = ((throw & np.uint64(0xFFFFFF)) * np.uint64(size)) >> np.uint64(24)
        place = owner * size + coordinate.astype(np.int64)
        np.minimum.at(earliest, place, rank)
        first = earliest[place] == rank
        signatures[place[first]] = throw[first]
    signatures = signatures.reshape(len(sets), size)
    for i in np.flatnonzero(np.isinf(earliest.reshape(len(sets), size)).any(axis=1)):
        signatures[i] = _longer_signature(sets[i], size)
    return signatures


def _longer_signature(cells: np.ndarray, size: int) -> np.ndarray:
    """The signature of one set whose darts left a coordinate empty: follow the ranks twice as far until none is."""
    reach = size * (math.log(size) + 3) / len(cells)
    while True:
        reach *= 2
        darts = int(reach + 5 * math.sqrt(reach)) + 5
        throws, throw = np.empty((darts, len(cells)), np.uint64), cells
        for i in range(darts):
            throws[i] = throw = (throw ^ (throw >> np.uint64(32))) * ODD + GOLDEN
        ranks = np.cumsum(-np.log(((throws >> np.uint64(24)) + np.uint64(1)) * 2.0 ** -40), axis=0)
        known = ranks <= min(reach, ranks[-1].min())
        throws, ranks = throws[known], ranks[known]
        order = np.argsort(-ranks)
        place = (((throws & np.uint64(0xFFFFFF)) * np.uint64(size)) >> np.uint64(24)).astype(np.int64)[order]
        if len(np.unique(place)) == size:
            signature = np.empty(size, np.uint64)
            signature[place] = throws[order]         # the last one written is the earliest dart
            return signature


def band_keys(sets: list[np.ndarray], bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One key for each band of each set's signature, as a matrix."""
    signatures = dart_signatures(sets, bands * rows).reshape(len(sets), bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for row in range(rows):
        keys = mix(keys * ODD + signatures[:, :, row])
    return keys


@F.pandas_udf(T.ArrayType(T.LongType()))
def _keys(texts: pd.Series) -> pd.Series:
    out, sets = [None] * len(texts), {}
    for i, text in enumerate(texts):
        cells = shingle_cells(text)
        if len(cells):
            sets[i] = cells
        if sets and (i + 1 == len(texts) or sum(map(len, sets.values())) > BLOCK_CELLS or len(sets) == BLOCK_SETS):
            for k, keys in zip(sets, band_keys(list(sets.values()))):
                out[k] = keys.view(np.int64)
            sets = {}
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _cells(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_cells(t).view(np.int64) for t in texts], dtype=object)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    Documents whose five-word shingles, counted with repeats and without case
    and punctuation, have a Jaccard similarity of 0.8 or more belong to one
    class, also through others. ``class_id`` is the least id of the class and
    marks the document to keep (``kept``). A text of under five words is one
    shingle. Texts without words (or null) are classes of their own: each of
    them is kept. Rows that repeat id and text are one document, and all
    carry its class. Rows without an id keep a null ``class_id`` if their
    whole class has none, and are kept then. Extra columns are ignored.

    Texts are scanned twice and never shuffled: the first scan yields the
    band keys, the second one the shingles of just those texts that share a
    key with another text. Equal texts are one node throughout.
    """
    return _classes(docs, id_column, text_column).drop("node")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each class of :func:`near_duplicates`, the kept one.

    Of rows that repeat id and text one stays. Columns and their order stay.
    """
    classes = _classes(docs, id_column, text_column).select(F.xxhash64("doc_id", "node").alias("mark_key"), "kept")
    marks = saved(classes.groupBy("mark_key").agg(F.max("kept").alias("mark_kept"), F.count("*").alias("mark_rows"))
                  .where("not mark_kept or mark_rows > 1"), "marks")
    key = F.xxhash64(id_column, F.xxhash64(text_column))
    unmarked, marked = split_rows(docs, key, marks)
    stays = marked.where(F.coalesce("mark_kept", F.lit(True))).withColumn("mark_key", key).dropDuplicates(["mark_key"])
    return unmarked.union(stays.select(*docs.columns))


def _classes(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of :func:`near_duplicates` and the ``node`` of each text."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("node", F.xxhash64("text"))

    has_words = F.col("text").rlike(r"[^\s\p{Punct}]")
    with passing_tables(docs.sparkSession) as save:
        keyed = save(texts.select("node", _keys("text").alias("buckets")).where("buckets is not null"), "bands")
        shared = keyed.select("node", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
            F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
        shared = key_filter(shared, "bucket")
        members = save(
            keyed.withColumn("buckets", keys_in_filter(shared, F.col("buckets")))
            .where(F.size("buckets") > 0).dropDuplicates(["node"]), "members", shared)
        linkable = key_filter(members, "node")
        sets = save(
            texts.where(in_filter(linkable, F.col("node"))).select("node", _cells("text").alias("cells")).dropDuplicates(["node"]),
            "shingles", linkable)

        def similar(pairs: DataFrame) -> DataFrame:
            both = (
                pairs.join(sets.toDF("b", "b_cells"), "b")
                .join(sets.toDF("a", "a_cells"), "a")
                .select("a", "b", F.size("a_cells").alias("n_a"), F.size("b_cells").alias("n_b"),
                        F.size(F.array_intersect("a_cells", "b_cells")).alias("common"))
            )
            return both.where(F.col("common") >= SIMILARITY * (F.col("n_a") + F.col("n_b") - F.col("common")))

        classes = linked_classes(members.join(with_shared(sets, "cells", element_counts(sets, "cells")), "node"), similar, SIMILARITY)
        placed = saved(
            texts.select("doc_id", "node", F.coalesce(has_words, F.lit(False)).alias("has_words"))
            .join(classes, "node", "left")
            .select("doc_id", "node", F.when(F.col("has_words"), F.coalesce("class_id", "node")).alias("class")), "placed")
    sizes = placed.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(sizes, "class", "left").select(
        "doc_id", "node",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    ).withColumn("kept", F.coalesce(F.col("class_id") == F.col("doc_id"), F.col("class_id").isNull()))
