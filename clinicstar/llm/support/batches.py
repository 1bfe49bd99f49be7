"""Run numpy code over Arrow batches in pieces of bounded size.

Working arrays are tens of times larger than the text they describe, so a task takes about half a
megabyte at a time. A longer text is a piece of its own and is never cut.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinicstar.llm.support.arrays import changes

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

_CHUNK_BYTES = 512 * 1024
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_batch_size(spark: SparkSession) -> None:
    """Unless the session has chosen a size, spare executors the copies of 64 MB batches of text."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _CHUNK_BYTES)


def _iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    if pa.types.is_list(values.type):
        sizes = 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    piece = np.cumsum(sizes + _ROW_OVERHEAD_BYTES, dtype=np.int64) // _CHUNK_BYTES
    cuts = [*np.flatnonzero(changes(piece)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(cuts))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def typed(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        if isinstance(values, np.ndarray):
            values = pa.array(
                values.view(np.int64) if values.dtype == np.uint64 else values
            )
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.RecordBatch.from_arrays([typed(field) for field in schema], schema=schema)


def map_chunks(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], Columns],
    schema: str,
    bulk: str = "text",
) -> DataFrame:
    """Turn each piece of ``rows`` into any number of rows. Column ``bulk`` sizes the pieces."""
    _set_default_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _iter_chunk_slices(batch[bulk]):
                yield _to_record_batch(step(batch[piece]), arrow_schema)

    # Plans and event logs show this name.
    run.__name__ = getattr(step, "func", step).__name__
    return rows.mapInArrow(run, schema)


def make_text_udf(step: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """A column function that gives a struct for each text. Further arguments are passed on."""
    _set_default_batch_size(SparkSession.active())
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            step(*(column[piece] for column in columns))
            for piece in _iter_chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [_to_record_batch(part, arrow_schema).to_struct_array() for part in results]
        )

    run.__name__ = getattr(step, "func", step).__name__
    return arrow_udf(run, struct)


def with_text_columns(
    docs: DataFrame,
    step: Callable[[pa.Array], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns that ``step`` computes from ``column``, replacing any of the same names."""
    computed = make_text_udf(step, schema)(sanitize_utf8(column))
    kept = docs.drop(*StructType.fromDDL(schema).names)
    # Unlike a projection, a generator is not evaluated again by filters on its result.
    return kept.select("*", inline(array(computed)))


def sanitize_utf8(column: str = "text") -> Column:
    """A column as text that Python can decode: broken UTF-8 becomes U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))
