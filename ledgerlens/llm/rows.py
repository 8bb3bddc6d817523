"""Row-wise work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.plans.common import ship_package

SLICE_ROWS = 512
SLICE_BYTES = 4 << 20


def to_arrow_type(name: str) -> pa.DataType:
    return {
        "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
        "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
    }[name]


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a plain DDL string such as ``"doc_id long, text string"``."""
    return pa.schema([(name, to_arrow_type(kind)) for name, kind in (field.split() for field in ddl.split(", "))])


def batches_of(rows: Iterator[tuple], ddl: str, limit_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches from row tuples, each cut when its strings and binaries reach ``limit_bytes``."""
    schema, held, size = arrow_schema(ddl), [], 0
    for row in rows:
        held.append(row)
        size += 16 * len(row) + sum(len(x) for x in row if isinstance(x, (str, bytes)))
        if size >= limit_bytes or len(held) >= 10_000:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*held, strict=True), schema, strict=True)], schema=schema
    )


def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of Python values, a slice of about SLICE_BYTES at a time."""
    for batch in batches:
        step = max(1, min(SLICE_ROWS, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes)))
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def map_rows(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str) -> DataFrame:
    """Apply ``work`` to the row tuples of each partition; it yields tuples of the columns in ``ddl``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: batches_of(work(read_rows(batches)), ddl), ddl)
