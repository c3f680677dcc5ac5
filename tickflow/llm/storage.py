"""Intermediate tables in the shared folder, so that a lost executor costs no earlier work."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tickflow.session import new_folder

FRUGAL = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",      # texts that a Python worker holds at once
}


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Queries built and run in this block take little memory for texts, and give back their shuffle files as soon as they end."""
    before = {name: spark.conf.get(name) for name in FRUGAL}
    try:
        for name, value in FRUGAL.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later stages read files that every executor
    reaches, whatever happens to the executors that wrote them. So the
    shuffle files behind the table are no longer needed, and go at once.
    """
    return _write(df, new_folder(df.sparkSession, name))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """A function like :func:`saved`, whose tables are deleted at the end of the block.

    What outlives the block must be saved in it, by :func:`saved`. Broadcasts
    given after the name are released once the table is written.
    """
    made = []

    def save(df: DataFrame, name: str, *spent: Broadcast) -> DataFrame:
        made.append(new_folder(spark, name))
        table = _write(df, made[-1])
        for broadcast in spent:
            broadcast.destroy()
        return table

    try:
        yield save
    finally:
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write(df: DataFrame, folder: str) -> DataFrame:
    with frugal(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
