"""User code on DataFrames: Arrow-batched Python functions, SQL registration, array-returning
functions followed by ``explode``, and per-partition transforms with one-time set-up.

Built-in column functions stay the first choice (they run in the JVM inside generated code); these
are for logic Spark cannot express. Rows travel to Python in Arrow batches, never one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def string_udf(fn: Callable[[str], str]):
    """A vectorised string-to-string function from a per-value one; NULL stays NULL."""

    @F.pandas_udf(T.StringType())
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return apply


def register_function(spark: SparkSession, name: str, fn: Callable[[str], str]) -> None:
    """Make ``fn`` callable by ``name`` from SQL."""
    spark.udf.register(name, string_udf(fn))


def explode_udf(df: DataFrame, fn: Callable[[object], list], col: str, out: str = "item",
                keep: tuple[str, ...] = (), item_type: T.DataType | None = None) -> DataFrame:
    """Apply an array-returning function to ``col`` and emit one row per element (a table function).
    Elements are strings unless ``item_type`` says otherwise."""

    @F.pandas_udf(T.ArrayType(item_type or T.StringType()))
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: [] if v is None else list(fn(v)))

    return df.select(*keep, F.explode(apply(F.col(col))).alias(out))


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: T.StructType | str,
                   setup: Callable[[], object] | None = None) -> DataFrame:
    """Transform each partition batch by batch; ``setup()`` runs once per partition (open a client,
    load a lookup) and its result is passed to every ``fn(batch, state)`` call of that partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup is not None else None
        for batch in batches:
            yield fn(batch, state)

    return df.mapInPandas(run, schema)


def run_sql(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name, then run ``sql``."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(sql)

