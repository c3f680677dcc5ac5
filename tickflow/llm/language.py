"""Language of a text by a byte convolutional network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)           # bytes that a filter sees
FILTERS = 16                 # filters of each width
DOCUMENTS_PER_LANGUAGE = 2_000
EPOCHS = 12
UNKNOWN = "und"
PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's bytes in rows of 256 that overlap by three, padded with spaces, and the bytes new in each."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    step = WINDOW_BYTES - max(WIDTHS) + 1
    count = max(1, -(-(len(data) - max(WIDTHS) + 1) // step))
    padded = np.full((count - 1) * step + WINDOW_BYTES, ord(" "), np.uint8)
    padded[:len(data)] = data
    rows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW_BYTES)[::step]
    return rows, np.minimum(step, np.maximum(1, len(data) - np.arange(count) * step))


@dataclass
class ByteNetwork:
    """Filters over one-hot bytes, the greatest response of each filter, and a softmax over languages."""

    languages: list[str]
    filters: dict[int, np.ndarray]       # width: (width, 256, FILTERS)
    weights: np.ndarray                  # (features, languages)
    bias: np.ndarray

    def responses(self, rows: np.ndarray):
        """For each width, the response of its filters at every byte of every row."""
        for width, table in self.filters.items():
            span = rows.shape[1] - width + 1
            response = table[0].take(rows[:, :span], axis=0)
            for i in range(1, width):
                response += table[i].take(rows[:, i:i + span], axis=0)
            yield response

    def features(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest response of every filter in each row, and the byte at which it begins."""
        places = [(r, r.argmax(axis=1)) for r in self.responses(rows)]
        return (np.hstack([np.take_along_axis(r, p[:, None], axis=1)[:, 0] for r, p in places]),
                np.hstack([p for _, p in places]))

    def probabilities(self, rows: np.ndarray, block: int = 64) -> np.ndarray:
        """Of each language, for each row; blocks keep the responses in the processor's cache."""
        return np.vstack([
            softmax(np.hstack([r.max(axis=1) for r in self.responses(rows[at:at + block])]) @ self.weights + self.bias)
            for at in range(0, len(rows), block)])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam on the first window of each text; half of them are cut short, as short texts are."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows = np.vstack([windows(t)[0][0] for t in texts])
    cut = np.where(rng.random(len(rows)) < 0.5, rng.integers(8, WINDOW_BYTES, len(rows)), WINDOW_BYTES)
    rows = np.where(np.arange(WINDOW_BYTES) < cut[:, None], rows, ord(" ")).astype(np.uint8)
    wanted = np.searchsorted(languages, labels)
    net = ByteNetwork(
        languages, {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*net.filters.values(), net.weights, net.bias]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 64):
            batch = order[at:at + 64]
            found, places = net.features(rows[batch])
            error = softmax(found @ net.weights + net.bias)
            error[np.arange(len(batch)), wanted[batch]] -= 1
            error /= len(batch)
            back = error @ net.weights.T
            slopes = []
            for k, width in enumerate(WIDTHS):       # only the bytes under the greatest response move a filter
                slope, part = np.zeros_like(net.filters[width]), slice(k * FILTERS, (k + 1) * FILTERS)
                for i in range(width):
                    seen = np.take_along_axis(rows[batch], places[:, part] + i, axis=1)
                    np.add.at(slope[i], (seen, np.arange(FILTERS)), back[:, part])
                slopes.append(slope)
            slopes += [found.T @ error, error.sum(axis=0)]
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def training_sample(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """About ``per_language`` snippets of each label of (text, lang), from a place in the text that its hash picks."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = {r["lang"]: min(1.0, per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return [], []
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for item in shares.items() for x in item))[F.col("lang")]
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0)) + 1) + 1
    rows = labelled.where(draw < share).select(
        F.substring("text", start.cast("int"), F.lit(WINDOW_BYTES)).alias("text"), "lang").distinct()
    rows = sorted(tuple(r) for r in rows.limit(2 * per_language * len(shares)).collect())
    return [r[0] for r in rows], [r[1] for r in rows]


def language_of(docs: DataFrame, held_out: Column, text_column: str = "text", lang_column: str = "lang") -> Column:
    """A column (lang_pred, score) for ``docs``, from a network trained on their labels where ``held_out`` is not true.

    Every window of a text votes with its probabilities, weighted by length;
    ``score`` is the share of the winner. Null texts, texts without a letter
    and all texts if there are no labels get ``und`` and 0.
    """
    known = docs.where(~F.coalesce(held_out, F.lit(False)))
    sample = training_sample(known.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not sample[0]:
        return nothing
    network = docs.sparkSession.sparkContext.broadcast(train(*sample))

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        net, out = network.value, []
        for text in texts:
            if not text:
                out.append((UNKNOWN, 0.0))
                continue
            rows, lengths = windows(text)
            votes = lengths @ net.probabilities(rows) / lengths.sum()
            out.append((net.languages[votes.argmax()], min(1.0, float(votes.max()))))
        return pd.DataFrame(out, columns=PREDICTION.names).astype({"lang_pred": object})

    return F.when(F.col(text_column).rlike(r"\p{L}"), predict(text_column)).otherwise(nothing)


def predict_languages(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                      lang_column: str = "lang") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, see :func:`language_of`.

    The network learns from a sample of about 2,000 labelled documents of
    each language, and only the whole text enters a prediction. Repeated rows
    are predicted alike; an empty table gives no rows. Extra columns are
    ignored.
    """
    return docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        language_of(docs, held_out, text_column, lang_column).alias("language"),
    ).select("doc_id", "held_out", "language.*")
