"""Reading text columns inside tasks: bounded slices of a batch, word boundaries and stable 64-bit word hashes.

Everything works on the bytes of an Arrow column at once, so that a word costs
a few machine operations rather than a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LARGE_SLICE = 4 << 20  # where each slice has a fixed cost, or counts that shrink as it grows
SPACE = 32


def _table(keep) -> np.ndarray:
    """Byte -> byte: A-Z lower-cased; what `keep` refuses becomes a space."""
    lower = [c + 32 if 65 <= c <= 90 else c for c in range(256)]
    return np.array([c if keep(c) else SPACE for c in lower], np.uint8)


# Words between ASCII white space (space, tab to carriage return).
SPACED = _table(lambda c: c != 32 and not 9 <= c <= 13)
# Words of ASCII digits, letters and all non-ASCII characters.
ALNUM = _table(lambda c: 48 <= c <= 57 or 97 <= c <= 122 or c >= 128)
# The same without digits.
LETTERS = _table(lambda c: 97 <= c <= 122 or c >= 128)

# The hash of a word is the sum of CODES[byte] * STEP ** position, mixed, modulo 2 ** 64.
CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of some texts, one after the other."""

    hashes: np.ndarray  # uint64
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]
    starts: np.ndarray  # byte offsets in `data`
    ends: np.ndarray
    data: np.ndarray  # all bytes after translation


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive rows of each batch with about `size` bytes of text at most, or a single longer text.

    The text is the batch's last column; null reads as the empty text.  What a
    task holds besides the incoming batch is bounded by the slice, whatever
    the number of rows and their lengths.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(batch.num_columns - 1).cast(pa.string()), "")
        ends = np.cumsum(pc.binary_length(column).to_numpy().astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at), column.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls, and the offset of each text (and the end)."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of each text, as `table` (SPACED, ALNUM or LETTERS) separates them."""
    data, offsets = text_bytes(texts)
    data = table[data]
    inside = data != SPACE
    cut = np.zeros(len(data) + 1, bool)  # a text starts or ends here
    cut[offsets] = True
    first, last = cut[:-1].copy(), cut[1:].copy()
    first[1:] |= ~inside[:-1]
    last[:-1] |= ~inside[1:]
    starts, ends = np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each span, the same in every task and run."""
    powers = np.full(len(data), STEP, np.uint64)
    powers[:1] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * powers, out=sums[1:])
    back = np.full(len(data) + 1, pow(STEP, -1, 1 << 64), np.uint64)
    back[:1] = 1
    np.cumprod(back, out=back)
    return mix((sums[ends] - sums[starts]) * back[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others (one to one)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive words; those of the last n - 1 positions are left out."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n if len(out) else 0):
        out = mix(out * np.uint64(31) + hashes[i : i + len(out)])
    return out


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's words; 0 for texts without words."""
    total = np.concatenate([np.zeros(1, np.result_type(values, np.int64)), np.cumsum(values, dtype=np.result_type(values, np.int64))])
    return total[bounds[1:]] - total[bounds[:-1]]


def pack(values: np.ndarray) -> bytes:
    """An array as the bytes of a binary column."""
    return np.ascontiguousarray(values).tobytes()
