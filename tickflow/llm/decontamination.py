"""Benchmark questions in documents, also with other numbers, names and units."""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tickflow.llm.keyfilter import key_filter, may_hold, split_rows
from tickflow.llm.storage import saved
from tickflow.llm.words import PUNCTUATION, mix, raw_bytes, window_hashes

WINDOW_WORDS = 8
LEAST_LITERALS = 5         # words of a window that are not placeholders
COVERAGE = 0.5             # windows of a question that a leaking document holds
BLOCK_WORDS = 4            # questions are cut into blocks of so many words to find edited copies
SHORT_WORDS = 8            # shorter questions are one block
MATCHING = 0.6             # words of a question that an edited copy keeps in order
BITS_PER_WINDOW = 1 << 16  # of the bitmaps that every window of every document meets
KNOWN_WORDS = 300_000
NUMBER = re.compile(rb"[+-]?[0-9]+(?:[.,:/][0-9]+)*")
UNITS = frozenset(
    b"mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds "
    b"ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month "
    b"months year years cent cents dollar dollars euro euros percent degrees mph kmh".split())
LITERAL, NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = range(4)
SLOT_CODES = mix(np.array([0, 101, 102, 103], np.uint64))

# Of each known word: its hash, its kind, whether it has a capital and whether it ends a sentence.
FACTS = np.dtype([("code", np.uint64), ("kind", np.int64), ("capital", bool), ("ends", bool)])


class Canonical:
    """Turns words into codes in which numbers, units and names are placeholders."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.facts = np.zeros(1024, FACTS)

    def look_up(self, word: bytes) -> int:
        bare = word.strip(PUNCTUATION)
        folded = bare.decode().casefold().encode()
        kind = NUMBER_SLOT if NUMBER.fullmatch(bare) else UNIT_SLOT if folded in UNITS else LITERAL
        self.numbers[word] = number = len(self.numbers)
        if number == len(self.facts):
            self.facts = np.concatenate([self.facts, np.zeros_like(self.facts)])
        self.facts[number] = (xxh3_64_intdigest(folded), kind, bare[:1].isupper(),
                              word.rstrip(b"\"')")[-1:] in b".!?:" and bare != b"")
        return number

    def codes(self, text: str | None) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """The words, the codes of their templates, their kinds and their plain codes.

        A capital that does not begin a sentence marks a name. Plain codes
        tell all words apart, but not their case.
        """
        words = raw_bytes(text).split()
        if len(self.numbers) > KNOWN_WORDS:
            self.__init__()
        numbers = self.numbers
        places = [numbers[w] if w in numbers else self.look_up(w) for w in words]
        if not places:
            return words, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        facts = self.facts[places]
        code, kind, capital, ends = (facts[name] for name in FACTS.names)
        inside = np.r_[False, ~ends[:-1]]
        kind[capital & inside & (kind == LITERAL)] = NAME_SLOT
        return words, np.where(kind == LITERAL, code, SLOT_CODES[kind]), kind, code

    def windows(self, words: list[bytes], codes: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, callable]:
        """Start and hash of each window with enough literal words, and a function that gives a window's slot values."""
        if len(words) < WINDOW_WORDS:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), list
        literals = np.convolve(kind == LITERAL, np.ones(WINDOW_WORDS, np.int64), "valid")
        starts = np.flatnonzero(literals >= LEAST_LITERALS)

        def slots(start: int) -> list[str]:
            return [words[i].strip(PUNCTUATION).lower().decode() for i in range(start, start + WINDOW_WORDS) if kind[i] != LITERAL]

        return starts, window_hashes(codes, WINDOW_WORDS)[starts], slots


def _window_rows(windows: tuple, keep=None) -> list[dict]:
    starts, hashes, slots = windows
    chosen = np.flatnonzero(keep(hashes)) if keep else range(len(starts))
    return [{"start": int(starts[i]), "window": int(hashes[i].view(np.int64)), "slots": slots(starts[i])} for i in chosen]


def plain(words: list[bytes]) -> list[str]:
    return [w.strip(PUNCTUATION).decode().casefold() for w in words]


def question_blocks(codes: np.ndarray) -> list[int]:
    """Hashes of the question's successive blocks of four words; a question under eight words is one block.

    Two changed words leave a block whole if there are three or more.
    """
    size = BLOCK_WORDS if len(codes) >= SHORT_WORDS else len(codes)
    return window_hashes(codes, size)[::max(size, 1)].view(np.int64).tolist()


def matching_share(question: list[str], passage: list[str]) -> float:
    """Share of the question's words that the passage holds in order; 0 if a number stands for different ones."""
    matcher = SequenceMatcher(None, question, passage, autojunk=False)
    matched, fills = 0, {}
    for kind, a, b, c, d in matcher.get_opcodes():
        matched += (b - a) * (kind == "equal")
        if kind in ("equal", "replace") and b - a == d - c:
            for old, new in zip(question[a:b], passage[c:d]):
                if NUMBER.fullmatch(old.encode()) and fills.setdefault(old, new) != new:
                    return 0.0
    return matched / len(question)


@F.pandas_udf(T.DoubleType())
def _matching_shares(questions: pd.Series, passages: pd.Series) -> pd.Series:
    return pd.Series([matching_share(list(q), list(p)) for q, p in zip(questions, passages)], dtype="float64")


WINDOWS = "array<struct<start: int, window: long, slots: array<string>>>"
QUESTION = f"struct<windows: {WINDOWS}, blocks: array<long>, words: array<string>>"
FOUND = f"struct<windows: {WINDOWS}, passages: array<struct<block: long, words: array<string>>>>"


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", question_column: str = "text") -> DataFrame:
    """One row per document and question it holds: ``doc_id``, ``item_id``, ``coverage`` and ``changed_slots``.

    Numbers, units and names become placeholders, so a question leaks also
    with other values. A document holds a question if it has at least half of
    the question's windows of eight words in the question's order, and fills
    the placeholders consistently: one value of the question always stands
    for one value of the document. ``changed_slots`` counts values that
    differ.

    Edited copies, copies in capitals and short questions are found by their
    plain words: a passage that shares a block of successive words with a
    question holds it if 60% of the question's words stand there in order.
    ``coverage`` is then that share and ``changed_slots`` null. A question
    under eight words has to be there word for word. Null texts and questions
    without words hold nothing and are not held. Repeated documents or
    questions give one row. Extra columns are ignored.

    The documents' windows and blocks meet bitmaps of the benchmark's in the
    scan, and only those that pass are shuffled to the hash joins.
    """
    @F.pandas_udf(QUESTION)
    def described(texts: pd.Series) -> pd.DataFrame:
        canonical, out = Canonical(), []
        for text in texts:
            words, codes, kind, exact = canonical.codes(text)
            out.append((_window_rows(canonical.windows(words, codes, kind)), question_blocks(exact), plain(words)))
        return pd.DataFrame(out, columns=["windows", "blocks", "words"])

    questions = saved(benchmark.select(F.col(item_column).alias("item_id"), described(question_column).alias("q")).select("item_id", "q.*"), "questions")
    items = (
        questions.select("item_id", F.size("windows").alias("item_windows"), F.explode("windows").alias("w"))
        .select("item_id", "item_windows", F.col("w.start").alias("item_start"), "w.window", F.col("w.slots").alias("item_slots"))
    )
    blocks = questions.select("item_id", "words", F.explode("blocks").alias("block")).distinct()
    known, known_blocks = (key_filter(*keys, BITS_PER_WINDOW) for keys in ((items, "window"), (blocks, "block")))
    lengths = [r.n for r in questions.select(F.size("words").alias("n")).where("n > 0").distinct().collect()]
    sizes = sorted({BLOCK_WORDS if n >= SHORT_WORDS else n for n in lengths})
    around = max(lengths, default=0)

    @F.pandas_udf(FOUND)
    def known_parts(texts: pd.Series) -> pd.DataFrame:
        canonical, out = Canonical(), []
        for text in texts:
            words, codes, kind, exact = canonical.codes(text)
            passages = []
            for size in sizes:
                if len(words) >= size:
                    hashes = window_hashes(exact, size)
                    passages += [{"block": int(hashes[i].view(np.int64)), "words": plain(words[max(0, i - around):i + size + around])}
                                 for i in np.flatnonzero(may_hold(known_blocks.value, hashes))]
            out.append((_window_rows(canonical.windows(words, codes, kind), lambda h: may_hold(known.value, h)), passages))
        return pd.DataFrame(out, columns=["windows", "passages"])

    found = saved(docs.select(F.col(id_column).alias("doc_id"), known_parts(text_column).alias("f")).select("doc_id", "f.*").where(
        "size(windows) > 0 or size(passages) > 0"), "found")
    share = F.when(F.size("words") >= SHORT_WORDS, MATCHING).otherwise(1.0)
    edited = (
        found.select("doc_id", F.explode("passages").alias("p")).select("doc_id", F.col("p.block").alias("block"), F.col("p.words").alias("passage"))
        .join(blocks, "block").withColumn("coverage", _matching_shares("words", "passage")).where(F.col("coverage") >= share)
        .select("doc_id", "item_id", "coverage", F.lit(None).cast("int").alias("changed_slots"))
    )
    hits = (
        found.select("doc_id", F.explode("windows").alias("w"))
        .select("doc_id", "w.*").join(items, "window")
        .withColumn("shift", F.col("start") - F.col("item_start"))
        .withColumn("fills", F.arrays_zip("item_slots", "slots"))
    )
    # One shift is one occurrence of the question in the document.
    occurrences = hits.groupBy("doc_id", "item_id", "item_windows", "shift").agg(
        F.collect_set("item_start").alias("starts"),
        F.array_distinct(F.flatten(F.collect_set("fills"))).alias("fills"))
    consistent = F.size("fills") == F.size(F.array_distinct("fills.item_slots"))
    changed = F.size(F.filter("fills", lambda f: f["item_slots"] != f["slots"]))
    refilled = (
        occurrences.where(consistent).groupBy("doc_id", "item_id", "item_windows").agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("starts")))).alias("found"), F.min(changed).alias("changed_slots"))
        .withColumn("coverage", F.col("found") / F.col("item_windows"))
        .where(F.col("coverage") >= COVERAGE)
        .select("doc_id", "item_id", "coverage", "changed_slots")
    )
    return refilled.union(edited).groupBy("doc_id", "item_id").agg(
        F.max("coverage").alias("coverage"), F.min("changed_slots").alias("changed_slots"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without those that hold a question of ``benchmark``. Columns and their order stay.

    Rows that share an id but not the text are judged by their own text.
    """
    key = F.xxhash64(id_column, text_column)
    leaks = benchmark_leaks(docs.select(key.alias("leak_key"), F.col(text_column).alias("leak_text")), benchmark, "leak_key", "leak_text")
    marks = saved(leaks.select(F.col("doc_id").alias("mark_key")).distinct(), "leaks")
    clean, marked = split_rows(docs, key, marks)
    return clean.union(marked.where("mark_key is null").select(*docs.columns))
