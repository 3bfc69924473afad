"""Vectorized Arrow UDF columns for logic that Spark's built-in functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedsift.sources.shipping import ship_library


def batched_column(
    batch_fn: Callable[..., Iterable], result_type: str, *inputs: Column
) -> Column:
    """Build a column by applying `batch_fn` to each batch of `inputs`, passed as Arrow arrays."""
    ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(batch_fn(*arrays), arrow_type)

    # Mark the UDF nondeterministic so Catalyst does not evaluate it a second time for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(*inputs)
