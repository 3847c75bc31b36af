"""Represent a batch of texts as one sequence of words or bytes, and hash its n-grams."""

from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from anchorline.llm.arrays import (
    sliding_uint64,
    splitmix64,
    lengths_to_offsets,
    ranges,
    get_text_buffers,
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextUnits(Protocol):
    """Texts concatenated in ``data``. Text ``i`` starts at byte ``offsets[i]`` and at unit ``first[i]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray

    def grams(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash every n-gram of ``length`` units, including those that cross text boundaries."""

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty unit ranges to byte ranges in ``data``."""

    @staticmethod
    def canonical(text: bytes) -> bytes:
        """Normalize ``text`` so that equal unit sequences have identical bytes."""


class Bytes:
    """Texts split into UTF-8 bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = get_text_buffers(texts)
        self.first = self.offsets

    def grams(self, length: int, seed: int = 0) -> np.ndarray:
        width = min(length, 8)
        windows = sliding_uint64(self.data)[: max(len(self.data) - width + 1, 0)]
        return _extend_hashes(
            splitmix64(windows if width == 8 else windows & _LOW_BYTES[width], seed),
            width,
            length,
        )

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, stops

    @staticmethod
    def canonical(text: bytes) -> bytes:
        return text


class Words:
    """Texts split into words on ASCII whitespace, without normalization."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = get_text_buffers(texts)
        is_word_byte = np.concatenate([[False], self._in_word(self.data), [False]])
        continues_word = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte[1:] ^ continues_word)
        self.stops = np.flatnonzero(is_word_byte[:-1] ^ continues_word)
        self.first = np.searchsorted(self.starts, self.offsets)

    @staticmethod
    def _in_word(data: np.ndarray) -> np.ndarray:
        return (data != 0x20) & ~_in_byte_range(data, 0x09, 0x0D)

    def prefixes(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most eight) of each word, packed into an integer."""
        return (
            sliding_uint64(self.data)[self.starts]
            & _LOW_BYTES[np.minimum(self.stops - self.starts, length)]
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word."""
        return range_hashes(self.data, self.starts, self.stops)

    def grams(self, length: int, seed: int = 0) -> np.ndarray:
        return ngram_hashes(self.hashes(), length, seed)

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.stops[stops - 1]

    @staticmethod
    def canonical(text: bytes) -> bytes:
        return b" ".join(text.split())


class Terms(Words):
    """Texts lowercased and split on whitespace and on ASCII, Latin-1, general and CJK punctuation."""

    def __init__(self, texts: pa.Array):
        super().__init__(pc.utf8_lower(texts))

    @staticmethod
    def _in_word(data: np.ndarray) -> np.ndarray:
        is_word_byte = (
            _in_byte_range(data, ord("a"), ord("z"))
            | _in_byte_range(data, ord("0"), ord("9"))
            | (data >= 0x80)
        )
        latin1_symbol_starts = np.flatnonzero(data == 0xC2)
        is_word_byte[latin1_symbol_starts[:, None] + np.arange(2)] = False
        three_byte_starts = np.flatnonzero(_in_byte_range(data, 0xE2, 0xE3))
        is_word_byte[
            three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
        ] = False
        return is_word_byte


def range_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range in ``data``."""
    windows = sliding_uint64(data)
    lengths = stops - starts
    hashes = splitmix64(
        windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_indices] - 1) // 8
    range_indices = np.repeat(long_indices, block_counts)
    block_offsets = 8 * ranges(np.ones_like(block_counts), block_counts)
    tail_blocks = (
        windows[starts[range_indices] + block_offsets]
        & _LOW_BYTES[np.minimum(lengths[range_indices] - block_offsets, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        splitmix64(tail_blocks ^ splitmix64(block_offsets)),
        lengths_to_offsets(block_counts)[:-1],
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``length`` consecutive values."""
    return _extend_hashes(splitmix64(hashes, seed), 1, length)


def ngram_starts(
    unit_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of each n-gram of ``length`` units that lies within a single text."""
    counts = np.maximum(np.diff(unit_offsets) - length + 1, 0)
    return ranges(unit_offsets[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def _extend_hashes(hashes: np.ndarray, width: int, length: int) -> np.ndarray:
    """Combine hashes of ``width`` units into hashes of ``length`` units by repeatedly doubling the window."""
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * (splitmix64(np.array([width])) | 1)
        combined += hashes[step:]
        combined ^= combined >> 29
        hashes, width = combined, width + step
    return hashes


def _in_byte_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low
