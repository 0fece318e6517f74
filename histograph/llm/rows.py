"""Functions from the rows of a partition to new rows, passed on in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Put rows into batches of bounded size; only strings count as large."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size > 1 << 21:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*held), schema.types)], schema=schema)


def map_rows(df: DataFrame, rows: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply a function from the Arrow batches of a partition to rows."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: record_batches(rows(batches), arrow), schema)
