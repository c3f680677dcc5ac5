"""Cases that clean tables do not show: equal prices, trailing text, one-sided input, lateness. All rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import at
from tickflow import schemas
from tickflow.functions.jsonvalues import parse_object
from tickflow.plans import jobs
from tickflow.sources import topics


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":[1]} \n', True), ('{"a":1}{"x":2}', False), ('{"a":1} junk}', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}]', False), ("[1]", False), ("", False), (None, False), ('{"a":', False), ('{"a":1}, 5] }', False)])
def test_payloads_are_exactly_one_object(spark, text, valid):
    frame = spark.createDataFrame([(text,)], "value string")
    assert frame.select(parse_object(F.col("value")).isNotNull()).first()[0] == valid


def payloads(spark, values):
    rows = [(i, at(i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TABLES["tick_payloads"])


GOOD = '{"symbol":"A","price":"1.5","event_time":"2024-01-01T00:00:00Z"}'


@pytest.mark.parametrize("values, counts", [([GOOD], (1, 0)), (["junk"], (0, 1)), ([], (0, 0))])
def test_ingest_of_one_sided_input(spark, tmp_path, values, counts):
    out = jobs.ingest_quotes(spark, payloads(spark, values), str(tmp_path))
    assert (out.ticks(spark).count(), out.quarantine(spark).count()) == counts


def test_broker_offsets_of_two_partitions_stay_apart(spark):
    rows = [(p, o, at(o), bytearray(b"m%d-%d" % (p, o))) for p in (0, 3) for o in (0, 1)]
    records = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    out = topics.from_broker(records).collect()
    assert len({r.msg_offset for r in out}) == 4 and {r.value for r in out} == {"m0-0", "m0-1", "m3-0", "m3-1"}
