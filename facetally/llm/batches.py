"""Run a function over rows in Arrow batches, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes; a longer row stands alone."""
    rows = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    pending = [batch.slice(i, rows) for i in range(0, batch.num_rows, rows)][::-1]
    while pending:
        part = pending.pop()
        if part.num_rows > 1 and part.nbytes > 2 * limit:
            half = part.num_rows // 2
            pending += [part.slice(half), part.slice(0, half)]
        else:
            yield part


def map_rows(
    rows: DataFrame,
    columns: list[str | Column],
    output: dict[str, str],
    make: Callable[[], Callable[..., Iterable]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to ``columns`` of every row, a slice of rows at a time.

    ``make`` is called once per task and returns the function, which gets one Arrow array
    for each column and returns one sequence for each entry of ``output`` (name to type).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in slices(batch, slice_bytes):
                values = work(*part.columns)
                arrays = [pa.array(v, ARROW_TYPES[t]) for v, t in zip(values, output.values(), strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=list(output))

    return rows.select(*columns).mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in output.items()))


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; a null text is empty."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def draw(rows: DataFrame, about: int, *columns: str) -> DataFrame:
    """About ``about`` of the rows, chosen by a hash of ``columns``; all if there are fewer.

    Unlike a sorted limit this gathers nothing beyond the sample, however many tasks there are.
    """
    steps = 1 << 40
    share = min(1.0, about / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(*columns), F.lit(steps)) < int(share * steps))
