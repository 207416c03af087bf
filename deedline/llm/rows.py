"""Running a Python function over the rows of a table, one at a time, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Output rows gathered before they are handed back to Spark.
BATCH_ROWS = 2048


def map_rows(rows: DataFrame, start: Callable[[], Callable[..., list[tuple]]], schema: str, flush: bool = False) -> DataFrame:
    """Apply a function to each row and return the tuples it gives.

    ``start`` runs once per partition and returns the function, so it may load a model.
    The function gets the row's values by position. With ``flush`` it is called once more
    at the end of the partition, with nulls and ``last=True``, to give what it held back.
    """
    fields, width = to_arrow_schema(StructType.fromDDL(schema)), len(rows.columns)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call, out = start(), []
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                out.extend(call(*values))
                if len(out) >= BATCH_ROWS:
                    yield arrow_rows(out, fields)
                    out = []
        if flush:
            out.extend(call(*[None] * width, last=True))
        if out:
            yield arrow_rows(out, fields)

    return rows.mapInArrow(each, schema)


def arrow_rows(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type, from_pandas=True) for c, f in zip(columns, fields)], schema=fields)


def ddl(rows: DataFrame, columns: tuple[str, ...]) -> str:
    """The schema of some columns, to be followed by others."""
    return "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in columns)
