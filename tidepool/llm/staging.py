"""Written intermediate tables: how the operators of this package cut lineage.

A step whose result is read more than once is written as Parquet below the shared
folder of the session (``spark.checkpoint.dir``) and read back.  A lost executor
then costs the running tasks only, never the steps before them.

What is written on the way to a result can go as soon as that result is written itself: see :func:`settled`.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from tidepool.session import remove_folder, run_dir

#: While a table is written: shuffle files go when the write has ended, and Python workers get texts in small batches.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
#: Folders made here since the innermost :func:`settled` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return it as read from there.

    The session's settings are as before when this returns.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "llm")
    path = f"{folder}/{name}"
    if (made := _made.get()) is not None:
        made.append(folder)
    before = {name: spark.conf.get(name) for name in WRITE_SETTINGS}
    try:
        for name, value in WRITE_SETTINGS.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``make`` returns; the tables that were written on the way to it are removed."""
    on_the_way: list[str] = []
    outside = _made.set(on_the_way)
    try:
        df = make()
    finally:
        _made.reset(outside)
    result = written(df, name)
    for folder in on_the_way:
        remove_folder(df.sparkSession, folder)
    return result
