"""Record transforms: numeric narrowing, taps and bounded reads.

The per-record transforms of the purchase publish chain (value to key,
extract key field, topic routing) live with that job in
:mod:`tidepool.plans.purchases`; epoch conversion is
:func:`tidepool.plans.users.convert_timestamp`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def best_fit_type(dtype: T.DataType) -> T.DataType:
    """The narrowest type for an exact numeric, as a best-fit numeric mapping picks it.

    Scale 0 goes to the smallest integer type holding the precision, a
    positive scale to double; precision over 18 stays decimal.
    """
    if not isinstance(dtype, T.DecimalType) or dtype.precision > 18:
        return dtype
    if dtype.scale > 0:
        return T.DoubleType()
    if dtype.precision <= 2:
        return T.ByteType()
    if dtype.precision <= 4:
        return T.ShortType()
    if dtype.precision <= 9:
        return T.IntegerType()
    return T.LongType()


def fit_numeric(df: DataFrame) -> DataFrame:
    """Cast every exact numeric column to its best-fit type (a projection only)."""
    return df.select(*[F.col(f.name).cast(best_fit_type(f.dataType)).alias(f.name) for f in df.schema.fields])


def tap(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe records in flight without changing them.

    Returns the same rows plus an :class:`Observation` whose metrics are
    available once an action (or, on a stream, a micro-batch) has run.
    """
    observation = Observation(name)
    return df.observe(observation, *(metrics or (F.count(F.lit(1)).alias("records"),))), observation


def bounded_read(log: DataFrame, n: int, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` records in log order (a top-k, not a full sort)."""
    order = order or ["log_partition", "log_offset"]
    return log.orderBy(*order).limit(n)
