"""Splitting columns of texts into words inside Arrow batches.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. A batch's words are held as integer codes into
the batch's own dictionary, so the work per distinct word is done once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BLANKS = " \t\n\x0b\f\r"


@dataclass
class Words:
    """Word codes of consecutive texts; text ``i`` holds ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    dictionary: pa.Array


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``max_bytes``, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        piece = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """The words of each text (NULL: none), with A-Z lower-cased when ``lower``."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    encoded = flat.filter(real).dictionary_encode()
    return Words(encoded.indices.to_numpy(), before[offsets - offsets[0]], encoded.dictionary)


def unused_name(columns: list[str], name: str) -> str:
    """``name``, with as many marks after it as it takes to differ from all ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
