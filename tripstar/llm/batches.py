"""Small helpers for operators that run Python over Arrow batches of rows."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Text handled at once by a Python worker. Batches are sliced to it, so that
# memory doesn't depend on how long the documents of a partition are.
SLICE_BYTES = 8 << 20


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder it was imported from here.

    Where workers don't see that folder, the package has to be installed on them.
    """
    folder, environment = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if folder not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, folder]))


def slices(batches: Iterable[pa.RecordBatch], column: int | str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each piece.

    A single longer value makes a piece of its own; no row is dropped. The
    column is a string or binary one.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        if values.nbytes <= max_bytes:
            yield batch
            continue
        sizes = pc.binary_length(values).fill_null(0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        yield batch.slice(start)


def utf8_values(values: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL becomes empty."""
    binary = values.cast(pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary())
    return [v or b"" for v in binary.to_pylist()]
