"""Vectorised helpers for batches of UTF-8 texts: blocks, word spans, span hashes and
finite-state scans.

A batch is handled as one byte array with the offset of each text, so that a task's memory
follows the block size and not the number of texts. Null texts count as empty.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20
#: Unicode White_Space; Python's own test also takes four separators that are not in it.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Classes of code points, and of the bytes that continue one.
LETTER, NUMBER, OTHER, SPACE, INNER = range(5)
#: Bytes that part words where only ASCII white space does: tab to carriage return, and space.
ASCII_GAP = np.zeros(256, bool)
ASCII_GAP[[*range(0x09, 0x0E), 0x20]] = True


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive runs of texts as (bytes, offsets); ``offsets`` has one entry more than texts."""
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, where, data = texts.buffers()
    kind = np.dtype(np.int64 if wide else np.int32)
    offsets = np.frombuffer(where, kind, len(texts) + 1, texts.offset * kind.itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(texts))
        yield raw[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def batch_blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The rows of a batch in runs that hold one block of text each, with that block."""
    at = 0
    for data, offsets in blocks(batch[column]):
        yield batch.slice(at, len(offsets) - 1), data, offsets
        at += len(offsets) - 1


def arrow_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Lists of whole numbers from their values in a row and the length of each list."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32, copy=False)))


def from_strings(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The same form for Python strings."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    offsets = np.zeros(len(coded) + 1, np.int64)
    np.cumsum([len(c) for c in coded], out=offsets[1:])
    return np.frombuffer(b"".join(coded), np.uint8), offsets


def first_flags(n: int, offsets: np.ndarray) -> np.ndarray:
    """True where a text begins; one entry more than bytes, the last one True."""
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    first[n] = True
    return first


def spaced_words(data: np.ndarray, offsets: np.ndarray,
                 gap: np.ndarray = ASCII_GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ``gap`` bytes, by default ``[^\\x20\\x09-\\x0D]+``: byte starts, byte ends,
    and the word offset of each text."""
    n = len(data)
    first = first_flags(n, offsets)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~gap[data]
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | first[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for i, base in enumerate((_MULTIPLIER, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def rolling_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many spans, in time that does not depend on
    their lengths. ``values`` are unsigned 64-bit numbers."""
    powers, inverses = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans."""
    return rolling_hashes(_BYTE_VALUES[data], starts, ends)


@cache
def _code_point_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)),
                        np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def wide_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where code points of more than one byte begin, and the code points."""
    wide = np.flatnonzero(data >= 0xC0)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    b0, b1, b2, b3 = (padded[wide + i].astype(np.int64) for i in range(4))
    b1, b2, b3 = b1 & 63, b2 & 63, b3 & 63
    points = np.where(b0 < 0xE0, (b0 & 31) << 6 | b1,
                      np.where(b0 < 0xF0, (b0 & 15) << 12 | b1 << 6 | b2,
                               (b0 & 7) << 18 | b1 << 12 | b2 << 6 | b3))
    return wide, np.minimum(points, 0x10FFFF)


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of each code point at its first byte, ``INNER`` at its other bytes."""
    table = _code_point_classes()
    lead = np.full(256, INNER, np.uint8)
    lead[:128] = table[:128]
    out = lead[data]
    wide, points = wide_points(data)
    out[wide] = table[points]
    return out


def unicode_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces between white space of any kind: byte starts, byte ends, and each text's piece offset."""
    classes = byte_classes(data)
    wide = np.flatnonzero((classes == SPACE) & (data >= 0xC0))
    if not len(wide):
        return spaced_words(data, offsets)
    lead, data = data[wide], data.copy()  # wide white space turns into spaces, so positions stay
    data[wide] = data[wide + 1] = 32
    data[wide[lead >= 0xE0] + 2] = 32
    return spaced_words(data, offsets)


def scanned_states(symbols: np.ndarray, transitions: np.ndarray, width: int = 128) -> np.ndarray:
    """The state of an automaton in front of each symbol, starting in state 0.

    ``transitions[symbol, state]`` is the next state. The symbols are cut into chunks of
    ``width``. All chunks advance together and give one map each, from every entry state to
    its exit state. Composing maps is associative, so a parallel prefix scan finds the entry
    state of each chunk, and a second pass fills in the states inside.
    """
    count, (kinds, states) = len(symbols), transitions.shape
    if count == 0:
        return np.zeros(0, np.uint8)
    lanes = -(-count // width)
    grid = np.full(lanes * width, kinds, np.int32)
    grid[:count] = symbols
    grid = np.ascontiguousarray(grid.reshape(lanes, width).T) * states
    flat = np.concatenate([transitions.ravel(), np.arange(states)]).astype(np.int32)  # padding keeps the state
    maps = np.repeat(np.arange(states, dtype=np.int32)[:, None], lanes, 1)
    for row in grid:
        maps = flat.take(maps + row)
    step = 1
    while step < lanes:
        maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step].copy(), 0)
        step *= 2
    now = np.zeros(lanes, np.int32)
    now[1:] = maps[0, :-1]
    out = np.empty((width, lanes), np.uint8)
    for i, row in enumerate(grid):
        out[i] = now
        now = flat.take(now + row)
    return out.T.ravel()[:count]


def ragged_take(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``pool[start:start + length]`` of every span, one after the other."""
    total = int(lengths.sum())
    if total == 0:
        return pool[:0]
    step = np.ones(total, np.int64)
    kept = lengths > 0
    starts, lengths = starts[kept], lengths[kept]
    heads = np.cumsum(lengths) - lengths
    step[heads] = starts
    step[heads[1:]] -= starts[:-1] + lengths[:-1] - 1
    return pool[np.cumsum(step)]


class SpanCache:
    """Value lists of spans that were seen before, found by hash, in bounded memory.

    A table of fixed size holds one span per slot, and a newer span takes the slot of an older
    one. ``compute`` gets the positions of distinct unknown spans and returns their values as
    one array with the length of each list; the cache never changes what a span gives.
    """

    def __init__(self, slots_log2: int = 19, pool_size: int = 1 << 23, dtype=np.int32):
        self._shift = np.uint64(64 - slots_log2)
        self._keys = np.zeros(1 << slots_log2, np.uint64)
        self._start = np.zeros(1 << slots_log2, np.int64)
        self._length = np.zeros(1 << slots_log2, np.int64)
        self._pool = np.empty(pool_size, dtype)
        self._used = 0

    def lookup(self, hashes: np.ndarray, compute) -> tuple[np.ndarray, np.ndarray]:
        """Values of all spans in order, and the number of values of each span."""
        slots = (hashes >> self._shift).astype(np.int64)
        known = self._keys[slots] == hashes
        starts, lengths = self._start[slots], self._length[slots]
        pool = self._pool
        missing = np.flatnonzero(~known)
        if len(missing):
            new, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            values, sizes = compute(missing[at])
            heads = np.cumsum(sizes) - sizes
            if self._used + len(values) <= len(pool):
                self._pool[self._used:self._used + len(values)] = values
                heads = heads + self._used
                self._used += len(values)
                self._keep(new, heads, sizes)
            else:  # full: answer from a pool of this call and start anew
                heads = heads + self._used
                pool = np.concatenate([pool[:self._used], values])
                self._keys[:] = 0
                self._used = 0
            starts[missing], lengths[missing] = heads[back], sizes[back]
        return ragged_take(pool, starts, lengths), lengths

    def _keep(self, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        slots = (keys >> self._shift).astype(np.int64)
        self._keys[slots], self._start[slots], self._length[slots] = keys, starts, lengths
