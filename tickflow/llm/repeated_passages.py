"""Passages that repeat across documents, found by MinHash banding of content-anchored paragraphs."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.keyfilter import key_filter, keys_in_filter, may_hold, split_rows
from tickflow.llm.linking import linked_classes
from tickflow.llm.storage import passing_tables, saved
from tickflow.llm.words import GOLDEN, ODD, mix, numbered, raw_bytes, sliding_min, window_hashes, word_hashes

PASSAGE_WORDS = 51       # every repeated passage of so many words is found
PARAGRAPH_WORDS = 32
EDGE_WORDS = PASSAGE_WORDS - PARAGRAPH_WORDS     # a passage reaches no further beyond its outermost paragraphs
SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 8, 2         # 99.97% of the pairs at the similarity share a band
BLOCK = 256                # paragraphs whose least shingles are taken at once
BLOCK_KEYS = 256           # keys that travel together
BLOCK_BYTES = 500_000      # of text whose paragraphs are sought at once: bounds memory, not results
FREQUENT = (4, 16, 64, 256)      # numbers of paragraphs with a shingle at which it counts as more frequent
SEEDS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)).astype(np.uint32)[:, None, None]
HALF = np.uint64(32)       # half of a hash tells the shingles of two paragraphs apart
WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Paragraphs(NamedTuple):
    """Paragraphs of several texts: a row for each in all arrays but ``words``."""
    text: np.ndarray            # number of the text
    place: np.ndarray           # of the first word, in ``words``
    begin: np.ndarray           # where the text begins and ends in ``words``
    end: np.ndarray
    shingles: np.ndarray        # hashes of the five-word shingles, in order
    words: np.ndarray           # hashes of the words of all texts


def paragraphs(texts: list[str | None]) -> Paragraphs:
    """The texts' paragraphs of 32 words.

    Line breaks do not bound a copied passage, so paragraphs start where the
    content says: at each word whose shingle hash is the least among 20
    successive starts. Two copies of a passage of 51 words thus hold at least
    one paragraph with the same start inside the passage. Texts under 51
    words have no paragraphs.
    """
    split = [raw_bytes((text or "").lower()).split() for text in texts]
    long = [i for i, words in enumerate(split) if len(words) >= PASSAGE_WORDS]
    inside = np.arange(PARAGRAPH_WORDS - SHINGLE_WORDS + 1)
    if not long:
        none = np.zeros(0, np.int64)
        return Paragraphs(none, none, none, none, np.zeros((0, len(inside)), np.uint64), np.zeros(0, np.uint64))
    words = word_hashes([word for i in long for word in split[i]])
    ends = np.cumsum([len(split[i]) for i in long])
    shingles = window_hashes(words, SHINGLE_WORDS)
    rank = shingles[:len(words) - PARAGRAPH_WORDS + 1].copy()
    # No paragraph starts in a text's last 31 words; zeros there spoil every run of starts that reaches them.
    rank[(ends[:-1, None] - np.arange(1, PARAGRAPH_WORDS)).ravel()] = 0
    span = PASSAGE_WORDS - PARAGRAPH_WORDS + 1
    edge = np.full(span - 1, ~np.uint64(0))
    least_somewhere = (~sliding_min(np.concatenate([edge, ~sliding_min(rank, span), edge]), span) == rank) & (rank != 0)
    least_somewhere[1:] &= rank[1:] != rank[:-1]
    place = np.flatnonzero(least_somewhere)
    text = np.searchsorted(ends, place, side="right")
    begin = np.concatenate([[0], ends])[text]
    return Paragraphs(np.array(long)[text], place, begin, ends[text], shingles[place[:, None] + inside], words)


def shingle_sets(shingles: np.ndarray) -> np.ndarray:
    """Half of each shingle's hash, in ascending order for each paragraph; repeats get other values, so that they count."""
    halves = np.sort((shingles >> HALF).astype(np.uint32))
    again = np.flatnonzero((halves[:, 1:] == halves[:, :-1]).any(axis=1))
    halves[again] = (numbered(halves[again].astype(np.uint64)) >> HALF).astype(np.uint32) if len(again) else 0
    return halves


def band_keys(sets: np.ndarray) -> np.ndarray:
    """A key for each paragraph and band, from the least shingles under the band's orders."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.ones((len(sets), 1), np.uint64)
    for at in range(0, len(sets), BLOCK):
        least = (np.ascontiguousarray(sets[at:at + BLOCK].T) * SEEDS).min(axis=1)
        for row in range(ROWS):
            keys[at:at + BLOCK] = mix(keys[at:at + BLOCK] * ODD + least[row * BANDS:(row + 1) * BANDS].T)
    return keys


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts of about 500,000 bytes of text; a longer text is a part of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in pairwise(edges))


PARAGRAPH = T.StructType([
    T.StructField("first_word", T.IntegerType()), T.StructField("node", T.LongType()), T.StructField("buckets", T.ArrayType(T.LongType())),
    T.StructField("shingles", T.ArrayType(T.IntegerType())), T.StructField("before", T.BinaryType()), T.StructField("after", T.BinaryType())])


def _paragraph_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for the shingles of each paragraph, in their order."""
    out = np.full(len(shingles), PARAGRAPH_WORDS, np.uint64)
    for column in shingles.T:
        out = out * ODD + column
    return mix(out)


def _column(rows: np.ndarray) -> pa.Array:
    """Vectors as values, matrices as a list for each row and matrices of 16-bit numbers as the bytes of each row."""
    if rows.ndim == 1:
        return pa.array(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    if rows.dtype != np.uint16:
        return pa.ListArray.from_arrays(ends, rows.ravel())
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends * 2), pa.py_buffer(np.ascontiguousarray(rows))])


def _sorted_blocks(found: Iterator[np.ndarray], most: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Unsigned keys as sorted blocks, one for each of so many ranges, with ``most`` copies of a key at most.

    Keys are held until a block has about ``BLOCK_KEYS``, so more ranges do not mean more blocks.
    """
    held, size = [], 0
    for keys in found:
        held.append(keys)
        size += len(keys)
        if size >= BLOCK_KEYS * ranges:
            yield _blocks(np.sort(np.concatenate(held)), most, ranges)
            held, size = [], 0
    if size:
        yield _blocks(np.sort(np.concatenate(held)), most, ranges)


def _blocks(keys: np.ndarray, most: int, ranges: int) -> pa.RecordBatch:
    keys = keys[np.concatenate([np.ones(min(most, len(keys)), bool), keys[most:] != keys[:-most]])]
    step = keys.dtype.type((1 << 8 * keys.itemsize) // ranges + 1)
    part, starts = np.unique(keys // step, return_index=True)
    ends = np.append(starts, len(keys)).astype(np.int32) * keys.itemsize
    blocks = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(keys)])
    return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), blocks], ["part", "keys"])


def _merged(batches: Iterator[pa.RecordBatch], kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The keys that occur twice or more in the blocks, and how often."""
    keys = np.sort(np.frombuffer(b"".join(k.as_py() for batch in batches for k in batch.column("keys")), kind))
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    times = np.diff(np.append(starts, len(keys)))
    return keys[starts[times > 1]], times[times > 1]


def _ranges(df: DataFrame) -> int:
    return 16 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shared_keys(texts: DataFrame) -> DataFrame:
    """Each band key (``bucket``) that occurs in two rows of ``texts`` or more.

    Keys travel as sorted blocks, one for each range of keys, because nearly
    all of them occur once. A block keeps two copies of a key at most, so a
    passage that very many texts share adds little.
    """
    ranges = _ranges(texts)

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in _text_blocks(batches):
            found = paragraphs(batch.column("text").to_pylist())
            keys, text = band_keys(shingle_sets(found.shingles)).ravel(), np.repeat(found.text, BANDS)
            order = np.argsort(keys, kind="stable")
            keys, text = keys[order], text[order]
            once = np.ones(len(keys), bool)                 # a text that repeats itself has each key once
            once[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
            yield keys[once]

    def sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _sorted_blocks(keys_of(batches), 2, ranges)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(_merged(batches, np.uint64)[0].view(np.int64))], ["bucket"])

    blocks = texts.select("text").mapInArrow(sort_keys, "part long, keys binary")
    return blocks.repartition("part").mapInArrow(repeated, "bucket long")


def shingle_counts(sets: DataFrame) -> DataFrame:
    """Each shingle (``element``) that two paragraphs or more hold, with their number (``sets``).

    Most shingles occur once, so they travel as sorted blocks like the band
    keys. A block keeps as many copies of a shingle as the highest number of
    ``FREQUENT``: higher counts are not told apart.
    """
    ranges = _ranges(sets)

    def sort_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = (batch.column("shingles").flatten().to_numpy().view(np.uint32) for batch in batches)
        yield from _sorted_blocks(shingles, FREQUENT[-1], ranges)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, times = _merged(batches, np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int32)), pa.array(times.astype(np.int64))], ["element", "sets"])

    blocks = sets.select("shingles").mapInArrow(sort_shingles, "part long, keys binary")
    return blocks.repartition("part").mapInArrow(counted, "element int, sets long")


def frequency_levels(counts: DataFrame) -> list[Broadcast]:
    """For each number of ``FREQUENT``, a filter of the shingles that so many paragraphs hold."""
    return [held_by(counts, least) for least in FREQUENT]


def held_by(counts: DataFrame, least: int) -> Broadcast:
    """A filter of the shingles that ``least`` paragraphs or more hold."""
    key = F.shiftleft(F.col("element").cast("long"), 32).alias("key")
    return key_filter(counts.where(F.col("sets") >= least).select(key), "key")


def shared_shingles(held: Broadcast, shingles: Column) -> Column:
    """How many shingles of a paragraph another one may hold too; never too few."""
    @F.pandas_udf(T.IntegerType())
    def count(column: pd.Series) -> pd.Series:
        rows = np.vstack(column.to_list()).view(np.uint32).astype(np.uint64) << HALF
        return pd.Series(may_hold(held.value, rows).sum(axis=1).astype("int32"))

    return count(shingles)


def rarest(levels: list[Broadcast], shingles: Column) -> Column:
    """The four rarest shingles of a paragraph, as keys of which two similar paragraphs share at least one.

    Paragraphs have 28 shingles, and similar ones differ in three at most. If
    all are put in one order, their first four therefore meet. Rare ones come
    first, so edited copies of a frequent paragraph have few keys in common.
    """
    size = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
    most_different = size - math.ceil(2 * size * SIMILARITY / (1 + SIMILARITY))

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def first(column: pd.Series) -> pd.Series:
        rows = np.vstack(column.to_list()).view(np.uint32).astype(np.uint64) << HALF
        level = sum(may_hold(held.value, rows).astype(np.uint64) for held in levels)
        order = (rows >> np.uint64(3)) | (level << np.uint64(61))
        return pd.Series(list(np.sort(order, axis=1)[:, :most_different + 1].view(np.int64)), dtype=object)

    return first(shingles)


@F.pandas_udf(T.IntegerType())
def _equal_words(words: pd.Series, others: pd.Series) -> pd.Series:
    """How many of 19 words, given as 16 bits each, are equal before the first difference."""
    first, second = (np.frombuffer(b"".join(w), np.uint16).reshape(-1, EDGE_WORDS) for w in (words, others))
    differ = first != second
    return pd.Series(np.where(differ.any(axis=1), differ.argmax(axis=1), EDGE_WORDS).astype("int32"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of text that repeats: ``doc_id``, ``first_word``, ``n_words``, ``class_id``, ``kept``.

    Paragraphs of 32 words whose five-word shingles, counted with repeats,
    have a Jaccard similarity of 0.8 or more, also through others, share a
    ``class_id``. The paragraph
    of the least (doc_id, first_word) is ``kept``, with those that overlap it; the others are removals.
    Each piece is a paragraph with the words on both sides that equal those
    around the first equal paragraph, or around the kept one if it is the
    first itself. The pieces of a passage overlap and cover it to its ends.
    ``first_word`` counts the words between ASCII white space from 0. Words
    are compared without case. Only paragraphs that occur in two documents
    count; null and short texts and an empty table have none. Rows that
    repeat id and text are one document. Extra columns are ignored.

    Texts are scanned twice and never shuffled, as in the search for
    near-duplicate documents. Equal paragraphs are one node throughout, so
    only edited ones have to be compared. Of the paragraphs that collide in a
    band, those are compared that share one of their rarest shingles.
    """
    return _pieces(docs, id_column, text_column).drop("doc")


def _pieces(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of :func:`repeated_passages` and ``doc``, a hash of the document's id and text."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("doc_id", "text"))
    with passing_tables(docs.sparkSession) as save:
        return saved(_found_pieces(texts, save), "pieces")


def _found_pieces(texts: DataFrame, save: Callable) -> DataFrame:
    shared = save(shared_keys(texts), "keys")
    # Each key is looked up in two places, as one bitmap lets many pass by chance once millions of keys are shared.
    wanted = key_filter(shared, "bucket")
    again = key_filter(shared.select(F.shiftleft("bucket", 32).alias("bucket")), "bucket")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The paragraphs that share a band, and 16 bits of each word on both sides; the text's ends are marked by its own ``doc``."""
        around = np.arange(EDGE_WORDS)
        for batch in _text_blocks(batches):
            found = paragraphs(batch.column("text").to_pylist())
            sets = shingle_sets(found.shingles)
            keys = band_keys(sets)
            keys = np.where(may_hold(wanted.value, keys) & may_hold(again.value, keys << HALF), keys, np.uint64(0))
            at = np.flatnonzero(keys.any(axis=1))
            if not len(at):
                continue
            owner, place, begin, end = (column[at] for column in found[:4])
            docs, words = batch.column("doc").to_numpy()[owner], (found.words >> HALF).astype(np.uint16)

            def beside(steps: np.ndarray) -> np.ndarray:
                there = place[:, None] + steps
                own = (there >= begin[:, None]) & (there < end[:, None])
                return np.where(own, words[np.where(own, there, 0)], docs.astype(np.uint16)[:, None])

            columns = [(place - begin).astype(np.int32), _paragraph_hashes(found.shingles[at]).view(np.int64), keys[at].view(np.int64),
                       sets[at].view(np.int32), beside(-1 - around), beside(PARAGRAPH_WORDS + around)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), pa.array(docs), *map(_column, columns)], schema.names)

    schema = T.StructType([*texts.select("doc_id", "doc").schema.fields, *PARAGRAPH.fields])
    found = save(texts.select("doc_id", "doc", "text").mapInArrow(candidates, schema).withColumn(
        "buckets", F.array_remove("buckets", 0)), "paragraphs", wanted, again)
    # Equal paragraphs need no comparison, so shingles matter only where a band holds different ones.
    members = found.select(F.explode("buckets").alias("bucket"), "node")
    mixed = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    mixed = key_filter(mixed, "bucket")
    in_mixed = F.size(keys_in_filter(mixed, F.col("buckets"))) > 0
    sets = save(found.where(in_mixed).select("node", "shingles").dropDuplicates(["node"]), "shingles", mixed)

    def similar(pairs: DataFrame) -> DataFrame:
        both = (
            pairs.join(sets.toDF("b", "b_shingles"), "b").join(sets.toDF("a", "a_shingles"), "a")
            .select("a", "b", (F.size("a_shingles") + F.size("b_shingles")).alias("total"),
                    F.size(F.array_intersect("a_shingles", "b_shingles")).alias("common"))
        )
        return both.where(F.col("common") >= SIMILARITY * (F.col("total") - F.col("common")))

    counts = save(shingle_counts(sets), "counts")
    levels, held_twice = frequency_levels(counts), held_by(counts, 2)
    rare = save(sets.select(
        "node", rarest(levels, F.col("shingles")).alias("buckets"), F.size("shingles").alias("size"),
        shared_shingles(held_twice, F.col("shingles")).alias("shared")), "rare", *levels, held_twice)
    classes = linked_classes(rare, similar, SIMILARITY)
    place = F.struct("doc_id", "doc", "first_word", "before", "after")
    firsts = found.groupBy("node").agg(F.min(place).alias("first"), F.min("doc").alias("low"), F.max("doc").alias("high"))
    firsts = save(firsts.join(classes, "node", "left").withColumn("class_id", F.coalesce("class_id", "node")), "firsts")
    originals = firsts.groupBy("class_id").agg(
        F.min("first").alias("original"), F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").drop("low", "high")

    def compared(rows: DataFrame, model: str) -> DataFrame:
        """Pieces from paragraphs with a ``model``, the one whose surroundings tell how far the passage reaches."""
        return rows.select(
            "doc_id", "doc", "first_word", "class_id", "kept_doc", "kept_word",
            F.col(f"{model}.doc").alias("model_doc"), F.col(f"{model}.first_word").alias("model_word"),
            _equal_words("before", f"{model}.before").alias("left"), _equal_words("after", f"{model}.after").alias("right"))

    keeps = [F.col("original.doc").alias("kept_doc"), F.col("original.first_word").alias("kept_word")]
    models = save(firsts.join(originals, "class_id").select("node", "class_id", "first", "original", *keeps), "models")
    is_first = (F.col("doc") == F.col("first.doc")) & (F.col("first_word") == F.col("first.first_word"))
    copies = found.select("node", "doc_id", "doc", "first_word", "before", "after").join(models.drop("original"), "node").where(~is_first)
    # Paragraphs a few words apart are similar too, so the kept one does not remove those that overlap it.
    kept = (F.col("doc") == F.col("kept_doc")) & (F.col("first_word") < F.col("kept_word") + PARAGRAPH_WORDS)
    pieces = save(
        compared(models.select("first.*", "class_id", "original", "kept_doc", "kept_word"), "original").union(compared(copies, "first"))
        .withColumn("kept", kept).drop("kept_doc", "kept_word").distinct(), "pieces")
    # A kept piece reaches as far as any copy that was compared with it.
    widest = pieces.where("not kept").groupBy(F.col("model_doc").alias("doc"), F.col("model_word").alias("first_word")).agg(
        F.max("left").alias("left"), F.max("right").alias("right"))
    kept = pieces.where("kept").drop("left", "right").join(widest, ["doc", "first_word"], "left").fillna(0, ["left", "right"])
    return pieces.where("not kept").unionByName(kept).select(
        "doc_id", "doc", (F.col("first_word") - F.col("left")).alias("first_word"),
        (F.col("left") + PARAGRAPH_WORDS + F.col("right")).alias("n_words"), "class_id", "kept")


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([t if p is None else cut_words(t, p, 1) for t, p in zip(texts, places)], dtype=object)


def cut_words(text: str, starts, size: int) -> str:
    """The text without the runs of ``size`` words that begin at word numbers ``starts``."""
    words = [m.span() for m in WORD.finditer(text)]
    out, at, end = [], 0, 0
    for start in sorted(starts):
        out.append(text[at:max(at, words[start][0])] if start > end or not end else "")
        end = max(end, start + size)
        at = words[end][0] if end < len(words) else len(text)
    return "".join([*out, text[at:]])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each repeated passage cut out of all documents but the one that keeps it.

    Rows that share an id but not the text are documents of their own.
    Columns and their order stay. Documents of which only white space is left
    are dropped; those that had none to begin with stay.
    """
    cuts = _pieces(docs, id_column, text_column).where("not kept").groupBy(F.col("doc").alias("mark_key")).agg(
        F.array_distinct(F.flatten(F.collect_list(F.expr("sequence(first_word, first_word + n_words - 1)")))).alias("mark_words"))
    uncut, cut = split_rows(docs, F.xxhash64(id_column, text_column), saved(cuts, "cuts"))
    left = F.when(F.col("mark_words").isNull(), F.col(text_column)).otherwise(_without(text_column, "mark_words"))
    has_words = F.col("mark_words").isNull() | F.col(text_column).rlike(r"[^\x20\x09-\x0D]")
    return uncut.union(cut.withColumn(text_column, left).where(has_words).select(*docs.columns))
