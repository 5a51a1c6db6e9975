"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.session import ship_library

# Text handled at once inside a Python task; a longer text is a slice of its own.
SLICE_CHARS = 1_000_000


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Arrow batches cut into slices of about ``SLICE_CHARS``, with their texts (null as empty).

    Temporary arrays in a task then stay small whatever the batch size and
    however unequal the texts are.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start, size, held = 0, 0, []
        for i in range(batch.num_rows):
            value = column[i].as_py() or ""
            if held and size + len(value) > SLICE_CHARS:
                yield batch.slice(start, i - start), held
                start, size, held = i, 0, []
            held.append(value)
            size += len(value)
        if held:
            yield batch.slice(start), held


def map_texts(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this library importable in the Python workers."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, even if ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def unit_interval(*parts: Column) -> Column:
    """A uniform number in [0, 1) fixed by the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))
