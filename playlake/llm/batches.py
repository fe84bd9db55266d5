"""Run a function over the Arrow batches of a few columns of a table."""

from __future__ import annotations

import ctypes
import hashlib
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from playlake.sources.workspace import new_workspace

#: Rows with more text than this together are handed over in several parts.
PART_BYTES = 16 << 20
#: The same for functions that hold several times their input.
SMALL_PART_BYTES = 4 << 20


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def parts(batch: pa.RecordBatch, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``part_bytes``, or of one row."""
    pieces = max(1, batch.nbytes // part_bytes)
    step = max(1, -(-batch.num_rows // pieces))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def give_back_memory() -> None:
    """Return freed memory to the system; glibc keeps it otherwise, often over 100 MB in a worker."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def each_part(
    batches: Iterator[pa.RecordBatch], part_bytes: int, finish: Callable[[], object] = lambda: None
) -> Iterator[pa.RecordBatch]:
    """The parts of all batches of a task.  Memory is given back before the next batch is read and after the
    last one, since an idle worker stays beside those of the next tasks."""
    try:
        for batch in batches:
            yield from parts(batch, part_bytes)
            del batch
            give_back_memory()
    finally:
        finish()
        give_back_memory()


def as_array(values: list | pa.Array, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def written(table: DataFrame) -> DataFrame:
    """The table as written to the shared folder, in less space than a checkpoint takes."""
    path = new_workspace(table.sparkSession, "corpus-step")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def map_parts(
    table: DataFrame,
    columns: list[Column],
    function: Callable[[pa.RecordBatch], dict[str, list]],
    schema: str,
    part_bytes: int = PART_BYTES,
    finish: Callable[[], object] = lambda: None,
) -> DataFrame:
    """``function`` takes a part of ``columns`` and returns lists by column name.

    ``finish`` is called at the end of each task, to let go of what a worker, which serves many
    tasks, need not keep.

    Only the named columns leave the JVM, so other columns of the table, of
    whatever name, neither cost anything nor clash with the result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    out = to_arrow_schema(_parse_datatype_string(schema))

    def convert(part: pa.RecordBatch) -> pa.RecordBatch:
        made = function(part)
        return pa.RecordBatch.from_arrays([as_array(made[field.name], field.type) for field in out], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Unlike a loop, map() does not hold on to a part while the next one is read.
        yield from map(convert, each_part(batches, part_bytes, finish))

    return table.select(*columns).mapInArrow(run, schema)


def map_rows(
    table: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """``function`` takes whole rows and returns rows of the same columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(function, each_part(batches, SMALL_PART_BYTES))

    return table.mapInArrow(run, table.schema)


def with_texts(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
    """The batch with other texts, and ``n_chars`` to fit if there is such a column."""
    columns = dict(zip(batch.schema.names, batch.columns, strict=True))
    columns["text"] = pa.array(texts, batch.schema.field("text").type)
    if "n_chars" in columns:
        sizes = [None if text is None else len(text) for text in texts]
        columns["n_chars"] = pa.array(sizes, batch.schema.field("n_chars").type)
    return pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)
