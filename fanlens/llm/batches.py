"""Arrow batches of texts in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches so that each slice holds about ``size`` bytes of text.

    A slice has at least one row, however long its text is.  NULL texts count as empty.
    """
    for batch in batches:
        texts = batch.column(column)
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        begin = held = 0
        for row, length in enumerate(lengths):
            if held and held + length > size:
                yield _slice(batch, column, begin, row)
                begin, held = row, 0
            held += length
        if begin < len(lengths):
            yield _slice(batch, column, begin, len(lengths))


def _slice(batch: pa.RecordBatch, column: str, begin: int, end: int):
    part = batch.slice(begin, end - begin)
    return part, [text or "" for text in part.column(column).to_pylist()]
