"""Approximate nearest vectors: a neighbour graph cut into balanced parts, and a classifier that routes to them."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.storage import saved

SAMPLE = 8_192             # vectors that the graph and the classifier are fitted on
MOST_PARTS = 512
PROBED_SHARE = 0.95        # of a query's neighbours that its parts are expected to hold
HIDDEN, STEPS, BATCH = 128, 960, 128
CANDIDATES, QUERIES, ROWS = 8_192, 1_024, 128     # compared by one task, and at once: bounds memory, not results
HITS = "query_id long, vec_id long, score double"


def part_count(vectors: int) -> int:
    """Parts for so many vectors: a power of two near a quarter of their root, so parts and their sizes both grow."""
    return min(MOST_PARTS, 2 ** max(0, round(math.log2(max(1.0, math.sqrt(vectors) / 4)))))


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """The ``neighbours`` other vectors with the largest inner product, for each vector."""
    out = np.empty((len(vectors), neighbours), np.int64)
    for at in range(0, len(vectors), 512):
        near = vectors[at:at + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out[at:at + 512] = np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut the graph into equal ``parts`` with few edges between them, by halving all parts again and again.

    Each part is halved at the median of a value that is smoothed over its
    edges, so neighbours mostly land on the same side.
    """
    count = len(vectors)
    part = np.zeros(count, np.int64)
    ends = np.repeat(np.arange(count), graph.shape[1]), graph.ravel()
    for halved in (2 ** level for level in range(int(math.log2(parts)))):
        inside = part[ends[0]] == part[ends[1]]
        a, b = ends[0][inside], ends[1][inside]
        members = np.bincount(part, minlength=halved)
        degree = 1 + np.bincount(a, minlength=count) + np.bincount(b, minlength=count)
        value = vectors @ rng.normal(size=vectors.shape[1])
        for _ in range(30):
            value = (value + np.bincount(a, value[b], count) + np.bincount(b, value[a], count)) / degree
            value -= (np.bincount(part, value, halved) / members)[part]
            value /= np.sqrt(np.bincount(part, value * value, halved) / members)[part] + 1e-12
        order = np.lexsort((value, part))
        place = np.empty(count, np.int64)
        place[order] = np.arange(count) - (np.cumsum(members) - members)[part[order]]
        part = 2 * part + (2 * place >= members[part])
    return part


@dataclass
class Router:
    """A network with one hidden layer: the probability that a neighbour of a vector lies in each part."""

    weights: list[np.ndarray]

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.weights[0] + self.weights[1], 0)

    def out(self, hidden: np.ndarray) -> np.ndarray:
        x = hidden @ self.weights[2] + self.weights[3]
        e = np.exp(x - x.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, column: pd.Series) -> np.ndarray:
        vectors = np.vstack(column.to_list())
        return self.out(self.hidden(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)))


def fit_router(vectors: np.ndarray, parts: int, neighbours: int, seed: int = 0) -> Router:
    """Cut the neighbour graph of ``vectors`` and learn, by Adam, where the neighbours of a vector are."""
    rng = np.random.default_rng(seed)
    neighbours = min(neighbours, len(vectors) - 1)
    graph = neighbour_graph(vectors, neighbours)
    part = balanced_parts(vectors, graph, parts, rng)
    shares = np.zeros((len(vectors), parts))
    np.add.at(shares, (np.arange(len(vectors))[:, None], part[graph]), 1 / neighbours)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    size = vectors.shape[1]
    net = Router([rng.normal(0, 3 / math.sqrt(size), (size, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, (HIDDEN, parts)), np.zeros(parts)])
    means, squares = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    for step in range(1, STEPS + 1):
        batch = rng.integers(0, len(vectors), BATCH)
        hidden = net.hidden(vectors[batch])
        error = (net.out(hidden) - shares[batch]) / BATCH
        back = (error @ net.weights[2].T) * (hidden > 0)
        slopes = [vectors[batch].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
        for weight, slope, mean, square in zip(net.weights, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            weight -= 0.003 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def takes_part(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(count: int):
    """The nearest candidates of a block for each query of a block."""
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            ids, vectors = candidates.vec_id.to_numpy(), np.vstack(candidates.vector.to_list())
            # Up to count + 1 equal vectors may tie at the last place; rounding must not choose among them.
            kept = min(len(ids), 2 * count + 1)
            for at in range(0, len(queries), ROWS):
                block = queries.iloc[at:at + ROWS]
                own, asked = block.query_id.to_numpy(), np.vstack(block.vector.to_list())
                near = asked @ vectors.T
                near[own[:, None] == ids] = -np.inf
                best = np.argpartition(-near, kept - 1, axis=1)[:, :kept]
                score = (asked[:, None, :] * vectors[best]).sum(axis=2)      # the same for equal vectors, unlike a matrix product
                hits = pd.DataFrame({"query_id": np.repeat(own, kept), "vec_id": ids[best].ravel(), "score": score.ravel()})
                hits = hits[hits.query_id != hits.vec_id].sort_values(["score", "vec_id"], ascending=[False, True])
                found.append(hits.groupby("query_id", sort=False).head(count))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return search


def nearest_vectors(vectors: DataFrame, asked: Column, count: int = 20, probed_share: float = PROBED_SHARE,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest other vectors found for each row that is ``asked``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the inner product in double precision; equal scores are
    ranked by id. Every row is a candidate, in the part that the classifier
    finds most probable. A query is compared exactly with the candidates of
    its most probable parts, as many as are expected to hold ``probed_share``
    of its neighbours: few where vectors form clusters, most where they are
    spread evenly. The graph and the classifier are fitted on about 8,192
    vectors.

    Vectors that are null, zero, hold null or non-finite components or have
    another length than most take no part, nor do rows without an id. Rows
    that repeat an id and vector are one candidate. Extra columns are
    ignored.

    Of equal vectors, only the ``count + 1`` with the least ids can be among
    the nearest, so the others are no candidates. Large parts are compared in
    blocks, so near copies of one vector spread over many tasks.
    """
    vector = F.transform(vector_column, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_column).alias("vec_id"), vector.alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked")).where(
        F.col("vec_id").isNotNull() & takes_part(F.col("vector")))
    known = rows.agg(F.count("*").alias("rows"), F.mode(F.size("vector"), deterministic=True).alias("size")).first()
    rows = rows.where(F.size("vector") == F.lit(known["size"]))
    parts = part_count(known["rows"])

    equal = F.row_number().over(W.partitionBy("vector").orderBy("vec_id"))
    candidates = rows.select("vec_id", "vector").distinct().withColumn("copy", equal).where(F.col("copy") <= count + 1)
    candidates = saved(candidates.select("vec_id", "vector"), "candidates")
    draw = F.pmod(F.xxhash64("vector"), F.lit(max(known["rows"], SAMPLE))) < SAMPLE
    sample = sorted(tuple(r.vector) for r in candidates.where(draw).select("vector").distinct().limit(2 * SAMPLE).collect())
    if len(sample) < 2 * parts:
        parts = 1
    router = fit_router(np.array(sample), parts, count) if parts > 1 else None
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    @F.pandas_udf(T.IntegerType())
    def likeliest(column: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probabilities(column).argmax(axis=1).astype("int32"))

    placed = saved(candidates.withColumn("part", likeliest("vector") if router else F.lit(0)), "placed")
    sizes = np.zeros(parts, np.int64)
    for row in placed.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def likely(column: pd.Series) -> pd.Series:
        chances = shared.value.probabilities(column)
        order = np.argsort(-chances, axis=1)
        before = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1) - np.take_along_axis(chances, order, axis=1)
        held = np.cumsum(sizes[order], axis=1) - sizes[order]
        wanted = (before < probed_share) | (held <= count)
        return pd.Series([o[w].astype("int32") for o, w in zip(order, wanted)], dtype=object)

    routed = saved(rows.where("asked").select(F.col("vec_id").alias("query_id"), "vector").distinct().withColumn(
        "parts", likely("vector") if router else F.array(F.lit(0))), "routed")
    probes = {r["part"]: r["count"] for r in routed.select(F.explode("parts").alias("part")).groupBy("part").count().collect()}

    def blocks(rows_of: dict, size: int) -> Column:
        return F.array(*(F.lit(max(1, -(-int(rows_of.get(p, 0)) // size))) for p in range(parts)))[F.col("part")]

    def block(of: str, rows_of: dict, size: int) -> Column:
        return F.pmod(F.xxhash64(of), blocks(rows_of, size)).cast("int")

    def every_block(rows_of: dict, size: int) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(rows_of, size) - 1))

    held = dict(enumerate(sizes))
    queries = routed.select("query_id", "vector", F.explode("parts").alias("part")).select(
        "*", block("query_id", probes, QUERIES).alias("query_block"), every_block(held, CANDIDATES).alias("block"))
    candidates = placed.select("*", block("vec_id", held, CANDIDATES).alias("block"), every_block(probes, QUERIES).alias("query_block"))
    keys = ["part", "block", "query_block"]
    hits = queries.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInPandas(_search(count), HITS)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
