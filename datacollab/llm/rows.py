"""Rows of a DataFrame as one stream of tuples per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 4096


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Applies ``function`` to each partition's rows, in their order and without loss of types."""
    result = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = function(row for b in batches for row in zip(*[c.to_pylist() for c in b.columns], strict=True))
        while part := list(islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, f.type) for column, f in zip(zip(*part, strict=True), result, strict=True)], schema=result)

    return df.mapInArrow(run, schema)
