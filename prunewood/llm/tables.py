"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prunewood.session import run_dir

_made: set[str] = set()
_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


def store(rows: DataFrame, kind: str) -> tuple[DataFrame, str]:
    """Write rows under the session's shared folder; return the stored table and its folder."""
    path = run_dir(rows.sparkSession, kind)
    _made.add(path)
    if (noted := _noted.get()) is not None:
        noted.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def saved(rows: DataFrame, kind: str) -> DataFrame:
    """Write rows under the session's shared folder and read them back.

    It cuts the lineage, so a lost executor costs only the tasks that it ran, and it lets
    later steps know the table's size.
    """
    return store(rows, kind)[0]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that ``store`` wrote in this process; nothing may read it any more.

    Other paths, and tables deleted before, are left alone.
    """
    if path not in _made:
        return
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)


@contextmanager
def noting_tables() -> Iterator[list[str]]:
    """Collect the folders of all tables stored inside the block, so that they can be removed later."""
    paths: list[str] = []
    token = _noted.set(paths)
    try:
        yield paths
    finally:
        _noted.reset(token)


def with_row_keys(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_row``, a number of its own for each row, whatever ids repeat or are null.

    The rows are stored with their keys, so all later reads agree on them.
    """
    return saved(rows.withColumn("_row", F.monotonically_increasing_id()), "keyed-rows")
