"""Message codecs round-trip exactly; the store is idempotent; topics replay whole."""

from pyspark.sql import functions as F
from tests.helpers import at
from tickflow.operators import messages, stats, ticks
from tickflow.plans import jobs, queries
from tickflow.sources.tables import read_table


def exact(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_tick_messages_round_trip(spark, sf0001):
    encoded = queries.tick_messages_encode(spark, sf0001)
    decoded = messages.decode_ticks(encoded)
    want = queries.distinct_ticks(spark, sf0001).drop("ingested_at")
    assert exact(decoded) == exact(want)
    nulls = encoded.where(F.col("value").contains("null")).count()
    assert nulls == 0


def test_stats_messages_decode_to_nested_rows(spark, sf0001):
    nested = queries.window_stats_nested(spark, sf0001)
    encoded = messages.encode_stats(nested).withColumn("msg_offset", F.monotonically_increasing_id())
    decoded = messages.decode_stat_messages(encoded)
    assert exact(decoded.select("symbol", "window", "timestamp", "avg_price", "std_price")) == \
        exact(stats.flatten_stats(nested))


def test_topic_round_trip_is_whole(spark, sf0001):
    got = jobs.tick_topic_round_trip(spark, sf0001)
    assert exact(got) == exact(queries.distinct_ticks(spark, sf0001).drop("ingested_at"))


def test_ingest_job_rerun_rewrites(spark, sf0001):
    payloads = read_table(spark, sf0001, "tick_payloads")
    out = jobs.run_folder(spark, "ingest-test")
    first = jobs.ingest_quotes(spark, payloads, out)
    n = first.ticks(spark).count() + first.quarantine(spark).count()
    again = jobs.ingest_quotes(spark, payloads, out)
    assert again.ticks(spark).count() + again.quarantine(spark).count() == n == payloads.count()


def test_reconcile_matches_a_brute_force_comparison(spark, sf0001):
    def by_key(df):
        return {(r.symbol, r.window, r.timestamp): r for r in df.collect()}

    published = by_key(queries.stat_messages_latest(spark, sf0001))
    recomputed = by_key(queries.window_stats(spark, sf0001))

    def agree(a, b):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= 1e-9 * max(abs(a), abs(b), 1.0)

    expected = {}
    for k in published.keys() | recomputed.keys():
        p, r = published.get(k), recomputed.get(k)
        if p is None:
            expected[k] = "unpublished"
        elif r is None:
            expected[k] = "no_ticks"
        elif not (agree(p.avg_price, r.avg_price) and agree(p.std_price, r.std_price)):
            expected[k] = "differs"
    got = {(r.symbol, r.window, r.timestamp): r.status for r in queries.window_stats_reconcile(spark, sf0001).collect()}
    assert got == expected
    assert set(expected.values()) <= {"unpublished", "no_ticks", "differs"}


def test_reconcile_of_statistics_with_themselves_is_empty(spark, sf0001):
    recomputed = queries.window_stats(spark, sf0001)
    published = recomputed.withColumn("msg_offset", F.lit(0).cast("long"))
    assert stats.reconcile_stats(published, recomputed).count() == 0
    one_lost = published.where(~((F.col("symbol") == "XQKVUSD") & (F.col("window") == "30s")))
    lost = stats.reconcile_stats(one_lost, recomputed)
    assert lost.where("status <> 'unpublished'").count() == 0
    assert lost.count() == recomputed.where("symbol = 'XQKVUSD' AND window = '30s'").count()
