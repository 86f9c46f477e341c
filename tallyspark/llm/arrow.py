"""Small helpers for functions that map Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of a string column, one value at a time; null is empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def lists(offsets, values: pa.Array) -> pa.Array:
    """A list column from the values of all rows and the rows' offsets into them."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
