"""Words of whole texts as arrays of 64-bit hashes, computed for an Arrow batch at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text has no words. Hashes depend only on
a word's bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\f\r"

#: Bytes hashed at a time, so that the working arrays stay small whatever the batch.
_BLOCK = 1 << 21

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256))
_LOWERED = _BYTE.copy()
_LOWERED[65:91] = _BYTE[97:123]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts, with the end last."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pa.array([], pa.large_string()) if len(texts) == 0 else texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def short_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts pass ``size`` bytes, so that work on a batch has bounded arrays; no text is cut."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the offsets of each text's words.

    The words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``. With
    ``lower``, A-Z count as a-z.
    """
    data, bounds = text_bytes(texts)
    inside = _IS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    starts[first] = inside[first]
    starts = np.flatnonzero(starts)
    table = _LOWERED if lower else _BYTE
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _BLOCK)))
        end = starts[to] if to < len(starts) else len(data)
        block = data[starts[at] : end]
        kept = np.flatnonzero(inside[starts[at] : end])
        begins = np.searchsorted(kept, starts[at:to] - starts[at])
        lengths = np.diff(np.append(begins, len(kept)))
        position = np.arange(len(kept)) - np.repeat(begins, lengths)
        factors = mix(np.arange(int(lengths.max()))) | np.uint64(1)
        sums = np.add.reduceat(table[block[kept]] * factors[position], begins)
        out[at:to] = mix(sums + lengths.astype(np.uint64))
        at = to
    return out, np.searchsorted(starts, bounds)


def sliding_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; run ``i`` starts at word ``i``."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    base, out, done = 0x9E3779B97F4A7C15 | 1, None, 0
    power, factor, size = words, base, 1  # power: hashes of runs of `size` words; factor: base ** size
    rest = width
    while rest:
        if rest & 1:
            if out is None:
                out = power
            else:
                n = len(words) - done - size + 1
                out = out[:n] + np.uint64(pow(base, done, 1 << 64)) * power[done : done + n]
            done += size
        rest >>= 1
        if rest:
            n = len(power) - size
            power = power[:n] + np.uint64(factor) * power[size : size + n]
            factor = factor * factor % (1 << 64)
            size *= 2
    return mix(out[: len(words) - width + 1])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches between groups of equal ``keys`` (integer columns without nulls).

    Yields tables that hold whole groups, with the offsets of the groups. No
    more than a batch and one group are held at a time.
    """
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        change = np.zeros(max(len(table) - 1, 0), dtype=bool)
        for k in keys:
            v = table.column(k).to_numpy()
            change |= v[1:] != v[:-1]
        return np.concatenate([[0], np.flatnonzero(change) + 1, [len(table)]])

    def last(batch: pa.RecordBatch, i: int) -> tuple:
        return tuple(batch.column(k)[i].as_py() for k in keys)

    for batch in batches:
        if len(batch) == 0:
            continue
        if held and last(held[-1], len(held[-1]) - 1) == last(batch, 0) == last(batch, len(batch) - 1):
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch])
        at = cut(table)
        if len(at) > 2:
            yield table.slice(0, at[-2]), at[:-1]
        held = table.slice(at[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, cut(table)
