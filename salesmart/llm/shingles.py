"""Sets of five-word shingles of whole texts, as 64-bit hashes computed on arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_PER_SHINGLE = 5
# Texts are hashed together up to this many bytes, and longer ones in pieces, which bounds the memory of a step.
BYTES_AT_ONCE = 1 << 18
# Texts that a task turns into Python objects at once.
BYTES_PER_SLICE = 1 << 21

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES[IS_SPACE] = 0
# A to Z count as their small letters.
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
PLACES = _random.integers(1, 1 << 63, WORDS_PER_SHINGLE, dtype=np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


POWERS = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(BYTES_AT_ONCE, STEP))))
POWERS_BACK = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(BYTES_AT_ONCE, STEP_BACK))))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads what is in the values over all of their bits, in place."""
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of bounded size; a longer text is a slice of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            end = max(int(np.searchsorted(sizes, before + BYTES_PER_SLICE, "right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    Words are stretches without ASCII white space, A-Z in lower case.  A text
    with fewer than five words has them all as its one shingle; one without
    words has an empty set.
    """
    waiting, size = [], 0
    for text in texts:
        text = (text or "").encode("utf-8", "surrogatepass")
        if waiting and size + len(text) >= BYTES_AT_ONCE:
            yield from _together(waiting)
            waiting, size = [], 0
        if len(text) >= BYTES_AT_ONCE:
            yield from _sets(_long_text(text), [None])
        else:
            waiting.append(text)
            size += len(text) + 1
    if waiting:
        yield from _together(waiting)


def _word_sums(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and the sum of each word's byte values times powers counted from its start."""
    space = IS_SPACE[text]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    return starts, np.add.reduceat(BYTE_VALUES[text] * POWERS[: len(text)], starts) * POWERS_BACK[starts]


def _together(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sets of short texts, hashed as one."""
    starts, sums = _word_sums(np.frombuffer(b"\n".join(texts), np.uint8))
    yield from _sets(_mixed(sums), np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])))


def _long_text(text: bytes) -> np.ndarray:
    """The hashes of a text's words, computed piece by piece."""
    found: list[np.ndarray] = []
    # Length so far of a word that goes on in the next piece.
    begun = 0
    for start in range(0, len(text), BYTES_AT_ONCE):
        piece = np.frombuffer(text, np.uint8, min(BYTES_AT_ONCE, len(text) - start), start)
        starts, sums = _word_sums(piece)
        open_end = not IS_SPACE[piece[-1]]
        length = len(piece) - int(starts[-1]) if open_end else 0
        if begun and len(starts) and starts[0] == 0:
            found[-1][-1:] += sums[:1] * np.uint64(pow(int(STEP), begun, 1 << 64))
            if open_end and len(starts) == 1:
                length += begun
            sums = sums[1:]
        begun = length
        if len(sums):
            found.append(sums)
    return _mixed(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _sets(words: np.ndarray, ends: Iterable[int | None]) -> Iterator[np.ndarray]:
    """The sets of texts whose hashed words follow each other, each up to one of `ends`."""
    padded = np.concatenate((words, np.zeros(WORDS_PER_SHINGLE, np.uint64)))
    shingles = np.zeros(len(words), np.uint64)
    for place, factor in enumerate(PLACES):
        shingles += padded[place : place + len(words)] * factor
    shingles = _mixed(shingles)
    first = 0
    for last in ends:
        last = len(words) if last is None else last
        count = last - first
        if count >= WORDS_PER_SHINGLE:
            yield np.unique(shingles[first : last - WORDS_PER_SHINGLE + 1])
        elif count:
            yield _mixed((words[first:last] * PLACES[:count]).sum(keepdims=True) + np.uint64(count))
        else:
            yield np.zeros(0, np.uint64)
        first = last
