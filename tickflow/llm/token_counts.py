"""Exact token counts of whole texts, however long."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 100_000      # texts beyond this are encoded in overlapping chunks
OVERLAP_CHARS = 1_000
STABLE_TOKENS = 8          # equal tokens needed on both sides of a seam
KNOWN_WORDS = 300_000      # word lengths that a worker remembers
SPACES = re.compile(r"[ \t-\r]+")


@cache
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, without truncation or padding; one for each process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark already runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_spaces(tokenizer) -> bool:
    """Whether white space always ends a token and belongs to none, so that words count one by one."""
    encoded = tokenizer.encode("a  b\n c", add_special_tokens=False)
    parts = [tokenizer.encode(w, add_special_tokens=False).ids for w in ("a", "b", "c")]
    return encoded.ids == sum(parts, []) and encoded.offsets == [(0, 1), (3, 4), (6, 7)]


def _tokens(tokenizer, text: str, start: int, end: int) -> np.ndarray:
    """Rows (id, first character, end) of the tokens of a chunk, with positions in the whole text."""
    encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
    rows = np.column_stack([encoded.ids, np.array(encoded.offsets, np.int64).reshape(-1, 2) + start])
    return rows.astype(np.int64)


def find_seam(left: np.ndarray, right: np.ndarray) -> tuple[int, int] | None:
    """Where two encodings of overlapping chunks agree: token numbers to cut the left and start the right at.

    The seam has eight equal tokens (id and position) on each side. A cut
    chunk can only disturb tokens near its cut, and a run of equal tokens
    shows that both encodings have come out of that stretch.
    """
    if not len(left) or not len(right):
        return None
    first = int(np.searchsorted(left[:, 1], right[0, 1]))
    places = {tuple(row): i for i, row in enumerate(left[first:].tolist(), first)}
    run = 0
    for j, row in enumerate(right.tolist()):
        i = places.get(tuple(row))
        if i is None:
            run = 0
            if row[1] > left[-1, 2]:
                return None
            continue
        run = run + 1 if run and i == previous + 1 else 1
        previous = i
        if run == 2 * STABLE_TOKENS:
            return i - STABLE_TOKENS + 1, j - STABLE_TOKENS + 1
    return None


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a huge text: encode overlapping chunks and splice them where they agree.

    If the overlap holds no seam, it is doubled, in the end back to the start
    of the previous chunk; then that chunk grows instead. So a text without
    any stable place is encoded in one piece.
    """
    total, start, end = 0, 0, min(chunk, len(text))
    left, settled = _tokens(tokenizer, text, start, end), 0      # the first tokens of left that are counted already
    while end < len(text):
        width, seam = overlap, None
        while seam is None and width < end - start:
            next_start, next_end = end - width, min(end + chunk, len(text))
            right = _tokens(tokenizer, text, next_start, next_end)
            seam = find_seam(left[settled:], right)
            width *= 2
        if seam:
            total += seam[0]
            left, settled, start, end = right, seam[1], next_start, next_end
        else:
            end = min(end + chunk, len(text))
            left = _tokens(tokenizer, text, start, end)
    return total + len(left) - settled


class TokenCounter:
    """Counts tokens of many texts; remembers the lengths of words where the tokenizer drops white space."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.by_word = drops_spaces(self.tokenizer)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        huge = {i: count_in_chunks(self.tokenizer, t) for i, t in enumerate(texts) if len(t) > CHUNK_CHARS}
        rest = [t for i, t in enumerate(texts) if i not in huge]
        counts = iter(self._by_word(rest) if self.by_word else self._whole(rest))
        return [huge[i] if i in huge else next(counts) for i in range(len(texts))]

    def _whole(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _by_word(self, texts: list[str]) -> list[int]:
        words = [SPACES.split(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for ws in words for w in ws if w not in self.known})
        for at in range(0, len(new), 2_000):
            block = new[at:at + 2_000]
            ends = np.cumsum([len(w) + 1 for w in block])
            encoded = self.tokenizer.encode(" ".join(block), add_special_tokens=False)
            owners = np.searchsorted(ends, [o[0] for o in encoded.offsets], side="right")
            self.known.update(zip(block, np.bincount(owners, minlength=len(block)).tolist()))
        return [sum(map(self.known.__getitem__, ws)) for ws in words]


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts equal those of the tokenizer on the whole text, without begin, end
    or other added special tokens; the strings of special tokens inside a
    text count as the tokenizer's default has it. Null counts as empty, 0
    tokens. Repeated rows stay, and extra columns are ignored. The file at
    ``tokenizer_path`` must exist on every executor.

    Each worker handles small blocks of texts, and the longest texts in
    chunks, so memory depends on neither their number nor their length.
    """
    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        counter, out = _counter(tokenizer_path), []
        values = texts.fillna("").tolist()
        for at in range(0, len(values), 200):
            out += counter.count(values[at:at + 200])
        return pd.Series(out)

    return (
        docs.select(F.col(id_column).alias("doc_id"),
                    F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
                    n_tokens(text_column).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
