"""Classes of linked items, found from shared bucket keys without listing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.keyfilter import key_filter, keys_in_filter
from tickflow.llm.storage import passing_tables, saved

FAN_OUT = 32
FIRST_BUCKETS = 4


def components(links: DataFrame, save: Callable[..., DataFrame] = saved) -> DataFrame:
    """Connected components of links (a, b): one row (node, class_id) for each linked node.

    ``class_id`` is the least node of the component. Links are turned into
    stars around ever smaller nodes until only stars are left, which takes a
    number of rounds that grows with the logarithm of the longest chain.
    Self-links are ignored; no links give no rows. ``save`` writes the links
    of each round.
    """
    edges = save(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    while not _are_stars(edges):
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        outward = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = outward.groupBy("u").agg(F.min("v").alias("low"))
        inward = outward.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = save(inward.where("u != v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("class_id")).union(edges.select("v", "v").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one edge to a lesser node, or is such a lesser node, but not both."""
    ends = edges.selectExpr("u as node", "1 as up", "0 as centre").union(edges.selectExpr("v", "0", "1"))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.max("centre").alias("centre")).where(
        "ups > 1 or (ups = 1 and centre = 1)").isEmpty()


def linked_classes(nodes: DataFrame, verify: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Group the items of ``nodes`` that ``verify`` confirms as linked.

    ``nodes`` has a row for each ``node``, with the keys of its ``buckets``,
    the ``size`` of its set and how many of its elements are ``shared``, that
    is, occur in another node too. ``verify`` takes candidate pairs (a, b) and
    returns those whose Jaccard similarity reaches ``similarity``. The result
    has a row (node, class_id) for each node with a link.

    In each round a few leaders of every bucket are compared with all its
    other members. Leaders have then met everybody and leave the bucket, and
    a bucket whose members have all joined one class is finished. Only
    buckets that still hold several classes go on, with 32 times as many
    leaders. Nodes with the fewest elements of their own lead first: the
    original of a group of edited copies has none. A first round over a few
    buckets of each node unites most of a large group, so the others have
    little left to compare. So a group of thousands of copies costs a few
    comparisons for each, and still no pair of different classes stays
    unexamined, except where the shared elements are too few for the
    similarity. Two nodes are compared in the first bucket that they still
    share, so several common buckets do not repeat a pair.
    """
    with passing_tables(nodes.sparkSession) as save:
        return saved(_linked_classes(nodes, verify, similarity, save), "classes")


def _linked_classes(nodes: DataFrame, verify: Callable, similarity: float, save: Callable) -> DataFrame:
    needed = similarity / (1 + similarity)

    def lead(members: DataFrame, fan: int) -> DataFrame:
        slot = F.pmod(F.xxhash64("node", F.lit(fan)), F.lit(fan))
        first = F.min(F.struct((F.col("size") - F.col("shared")).alias("own"), "node", "size", "shared", "class_id", "buckets"))
        return save(members.groupBy("bucket", slot.alias("slot")).agg(first.alias("leader")).select(
            "bucket", *(F.col(f"leader.{c}").alias(f"leader_{c}") for c in ("node", "size", "shared", "class_id", "buckets"))), "leaders")

    def links(members: DataFrame, leaders: DataFrame) -> DataFrame:
        first_common = F.array_min(F.array_intersect("buckets", "leader_buckets"))
        pairs = (
            members.join(leaders, "bucket")
            .where((F.col("class_id") != F.col("leader_class_id"))
                   & (F.least("shared", "leader_shared") >= needed * (F.col("size") + F.col("leader_size")))
                   & (F.col("bucket") == first_common))
            .select(F.least("node", "leader_node").alias("a"), F.greatest("node", "leader_node").alias("b"))
            .distinct()
        )
        return verify(pairs).select("a", "b")

    def class_links(found: DataFrame, nodes: DataFrame) -> DataFrame:
        """The links as pairs of the classes that they unite."""
        known = nodes.select("node", "class_id")
        return found.join(known.toDF("a", "class_a"), "a").join(known.toDF("b", "class_b"), "b").select(
            F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()

    def narrowed(nodes: DataFrame) -> DataFrame:
        """The nodes with those of their buckets that hold several classes."""
        mixed = key_filter(_mixed(_members(nodes)), "bucket")
        return save(nodes.withColumn("buckets", keys_in_filter(mixed, F.col("buckets"))).where(F.size("buckets") > 0), "nodes", mixed)

    nodes = save(nodes.where(F.col("shared") >= similarity * F.col("size")).select(
        "node", "buckets", "size", "shared", F.col("node").alias("class_id")), "nodes")
    some = _members(nodes.withColumn("buckets", F.slice("buckets", 1, FIRST_BUCKETS)))
    classes = save(components(links(some, lead(some, 1)), save), "classes")
    nodes = narrowed(_in_classes(nodes, classes))
    fan = 1
    while not nodes.isEmpty():
        members = _members(nodes)
        leaders = lead(members, fan)
        united = components(class_links(links(members, leaders), nodes), save)
        led = leaders.groupBy(F.col("leader_node").alias("node")).agg(F.collect_list("bucket").alias("led"))
        rest = nodes.join(led, "node", "left").withColumn(
            "buckets", F.when(F.col("led").isNull(), F.col("buckets")).otherwise(F.array_except("buckets", "led"))).drop("led")
        if not united.isEmpty():
            single = united.join(classes, "node", "left_anti")
            classes = save(_in_classes(classes, united).select("node", "class_id").union(single), "classes")
            rest = _in_classes(rest, united)
        nodes = narrowed(rest)
        fan *= FAN_OUT
    return classes


def _in_classes(rows: DataFrame, united: DataFrame) -> DataFrame:
    """``rows`` with the class that their own class has joined, if any."""
    return rows.join(united.toDF("class_id", "united"), "class_id", "left").withColumn(
        "class_id", F.coalesce("united", "class_id")).drop("united")


def _members(nodes: DataFrame) -> DataFrame:
    return nodes.select(F.explode("buckets").alias("bucket"), "*")


def _mixed(members: DataFrame) -> DataFrame:
    """The buckets that hold several classes."""
    classes = members.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    return classes.where("low < high").select("bucket")


def element_counts(sets: DataFrame, elements: str) -> DataFrame:
    """Each ``element`` of sets (node, elements), with the number of ``sets`` that hold it and the least ``node``."""
    return sets.select("node", F.explode(elements).alias("element")).groupBy("element").agg(
        F.min("node").alias("node"), F.count("*").alias("sets"))


def with_shared(sets: DataFrame, elements: str, counts: DataFrame) -> DataFrame:
    """Columns ``node``, ``size`` and ``shared`` for sets (node, elements), as :func:`linked_classes` needs them."""
    own = counts.where("sets = 1").groupBy("node").agg(F.count("*").alias("own"))
    return sets.select("node", F.size(elements).alias("size")).join(own, "node", "left").select(
        "node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("shared"))
