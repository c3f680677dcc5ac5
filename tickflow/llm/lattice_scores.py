"""Text probabilities under a unigram model of subwords, summed over all segmentations."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.storage import saved
from tickflow.llm.words import raw_bytes

END = "\n"                   # counts as a token after the words of each text; no word holds it
SPACE = "▁"             # how the subword vocabulary marks the start of a word
FREQUENT_WORDS = 200_000     # words at most that are sent to every executor; the others are joined
BUFFERED_WORDS = 200_000     # words that a task counts before it hands them on
BUCKETS_PER_DOUBLING = 8


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return raw_bytes(text).lower().split()


@cache
def _subwords(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of (text, learns) rows with their number in texts to learn from; a word may come several times."""
    def rows(counts: Counter) -> pd.DataFrame:
        words = pd.Series([w.decode() for w in counts], dtype=object)
        return pd.DataFrame({"word": words, "n": list(counts.values())})

    learned: Counter = Counter()
    for frame in frames:
        for text, learns in zip(frame.text, frame.learns):
            words = lower_words(text)
            if learns:
                learned.update(words)
                learned[END.encode()] += 1
            else:
                learned.update(dict.fromkeys(words, 0))
            if len(learned) > BUFFERED_WORDS:
                yield rows(learned)
                learned = Counter()
    yield rows(learned)


class Lattice:
    """Log probabilities of words, each summed over all ways to cut it into subwords."""

    def __init__(self, path: str, counts: dict[int, int], ends: int):
        """``counts``: how often training texts hold each subword; ``ends``: the number of these texts."""
        model = _subwords(path)
        pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
        total = sum(counts.values()) + ends + len(pieces) + 1
        score = {i: math.log((counts.get(i, 0) + 1) / total) for i in pieces}
        self.end = math.log((ends + 1) / total)
        self.scores = {model.id_to_piece(i): score[i] for i in pieces if not model.is_byte(i)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): score[i] for i in pieces if model.is_byte(i)}
        self.longest = max(map(len, self.scores))

    def log_probability(self, word: str) -> float:
        """Forward recursion: the paths that end at a character extend those that end where a subword starts.

        A character that is no subword is spelled in bytes.
        """
        text, scores, exp, log = SPACE + word, self.scores, math.exp, math.log
        forward = [0.0]
        for end in range(1, len(text) + 1):
            paths = [forward[start] + scores[piece] for start in range(max(0, end - self.longest), end)
                     if (piece := text[start:end]) in scores]
            if text[end - 1] not in scores:
                paths.append(forward[end - 1] + sum(self.bytes[b] for b in text[end - 1].encode()))
            top = max(paths)
            forward.append(top if len(paths) == 1 else top + log(sum([exp(p - top) for p in paths])))
        return forward[-1]


def lattice_scores(docs: DataFrame, vocabulary_path: str, held_out: Column,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the log10 probability of its text.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (word unigrams with one added to each count) and
    ``score`` (the subword model). Both models learn from the rows where
    ``held_out`` is not true.

    The subwords are those of the SentencePiece model at ``vocabulary_path``,
    which must exist on every executor. Its training frequencies are their
    scores, and the probability of a word sums over all segmentations. Null
    counts as an empty text, which has just its end. Repeated rows are scored
    alike; without training texts all subwords are equally likely. Extra
    columns are ignored.

    Words are counted and scored once for the whole corpus, spread by word.
    The most frequent ones (at most 200,000) go to every executor, so only
    rare words are joined, none of which is a hot key.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = texts.select("text", (~F.col("held_out")).alias("learns")).mapInPandas(count_words, "word string, n long")
    words = saved(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")
    ends = words.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    words = words.where(F.col("word") != END)
    total, distinct = words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    total, distinct = (total or 0) + ends, distinct + (ends > 0)
    rate = math.log10(total + distinct + 1)

    def count_subwords(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(_subwords(vocabulary_path).get_piece_size(), np.int64)
        for frame in frames:
            for ids, n in zip(_subwords(vocabulary_path).encode(frame.word.tolist(), num_threads=1), frame.n):
                for i in ids:
                    counts[i] += n
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"piece": used, "n": counts[used]})

    pieces = words.where("n > 0").mapInPandas(count_subwords, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    lattice = docs.sparkSession.sparkContext.broadcast(
        Lattice(vocabulary_path, {r.piece: r.n for r in pieces.collect()}, ends))

    @F.pandas_udf(T.DoubleType())
    def log10_probability(column: pd.Series) -> pd.Series:
        return pd.Series([lattice.value.log_probability(w) / math.log(10) for w in column], dtype="float64")

    scored = saved(words.select(
        "word", (F.col("n") > 0).cast("long").alias("known"), (F.log10(F.col("n") + 1) - rate).alias("base"),
        log10_probability("word").alias("score"),
        F.floor(F.log2(F.col("n") + 1) * BUCKETS_PER_DOUBLING).alias("bucket")), "scores")
    least, size = math.inf, 0
    for bucket, n in sorted(scored.groupBy("bucket").count().collect(), reverse=True):
        size += n
        if size > FREQUENT_WORDS:
            break
        least = bucket
    is_frequent = F.col("bucket") >= F.lit(float(least))
    rows = scored.where(is_frequent).select("word", "known", "base", "score").toPandas()
    frequent = docs.sparkSession.sparkContext.broadcast((
        {w.encode(): i for i, w in enumerate(rows.word)}, np.vstack([rows[["known", "base", "score"]].to_numpy(float), np.zeros(3)])))
    end = (float(ends > 0), math.log10(ends + 1) - rate, lattice.value.end / math.log(10))

    @F.pandas_udf("n_tokens long, known double, base double, score double, rare array<string>, times array<long>")
    def sums(column: pd.Series) -> pd.DataFrame:
        places, values = frequent.value
        out = []
        for text in column:
            tokens = lower_words(text)
            found = np.fromiter((places.get(w, -1) for w in tokens), np.int64, len(tokens))
            rare = Counter(tokens[i].decode() for i in np.flatnonzero(found < 0))
            out.append((len(tokens) + 1, *(values[found].sum(axis=0) + end), list(rare), list(rare.values())))
        return pd.DataFrame(out, columns=["n_tokens", "known", "base", "score", "rare", "times"])

    summed = saved(
        texts.select("doc_id", "held_out", sums("text").alias("sums")).select("doc_id", "held_out", "sums.*")
        .withColumn("row", F.monotonically_increasing_id()), "sums")
    rare = (
        summed.select("row", F.explode(F.arrays_zip("rare", "times")).alias("token"))
        .select("row", F.col("token.rare").alias("word"), F.col("token.times").alias("times"))
        .join(scored.where(~is_frequent), "word")
        .groupBy("row").agg(*(F.sum(F.col(c) * F.col("times")).alias(f"rare_{c}") for c in ("known", "base", "score")))
    )
    plus = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base", "score")}
    return summed.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus["known"].cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), plus["base"].alias("base_score"), plus["score"].alias("score"))
