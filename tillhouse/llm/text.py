"""Vectorised word splitting, shingling and character encoding. Texts must be an Arrow array without nulls."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import Lists, hash_integers, span_hashes

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Word start and stop offsets in the texts' concatenated bytes, plus the index of each text's first word."""

    text_bytes: Lists
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        text_bytes = Lists.from_bytes(texts)
        data = text_bytes.values
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bytes.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            text_bytes, starts, stops, np.searchsorted(starts, text_bytes.offsets)
        )

    def hashes(self) -> Lists:
        """Return a 64-bit hash of each word in each text. Words are read in 8-byte blocks."""
        padded = np.concatenate([self.text_bytes.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        blocks = Lists.ranges(0, (lengths + 7) >> 3)
        byte_offsets = blocks.values << 3
        block_widths = np.minimum(blocks.spread(lengths) - byte_offsets, 8)
        block_values = uint64_view[blocks.spread(self.starts) + byte_offsets] << (
            64 - 8 * block_widths
        ).astype(np.uint64)
        prefix_sums = np.cumulative_sum(
            hash_integers(block_values, byte_offsets + block_widths),
            include_initial=True,
        )
        return Lists(np.diff(prefix_sums[blocks.offsets]), self.offsets)

    def lines(self) -> tuple[Lists, np.ndarray]:
        """Return the start and exclusive stop word indices of each text's non-blank lines."""
        line_breaks = np.searchsorted(
            self.starts, np.flatnonzero(self.text_bytes.values == ord("\n"))
        )
        bounds = np.union1d(line_breaks, self.offsets)
        return Lists(bounds[:-1], np.searchsorted(bounds, self.offsets)), bounds[1:]


def hash_shingles(word_hashes: Lists, length: int) -> Lists:
    """Hash each shingle of `length` consecutive words. A shorter or empty text produces a single shingle."""
    starts = Lists.ranges(
        word_hashes.offsets[:-1], np.maximum(word_hashes.sizes - length + 1, 1)
    )
    stops = np.minimum(starts.values + length, starts.spread(word_hashes.offsets[1:]))
    return starts.holding(span_hashes(word_hashes.values, starts.values, stops))


def hash_lowercase_shingles(texts: pa.Array, length: int) -> Lists:
    return hash_shingles(Words.of(pc.utf8_lower(texts)).hashes(), length)


def encode_characters(texts: pa.Array) -> tuple[np.ndarray, Lists]:
    """Return the texts' sorted alphabet, which always includes a space, and each text as indices into it."""
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    is_used = np.bincount(code_points, minlength=128) > 0
    is_used[ord(" ")] = True
    alphabet_indices = np.cumsum(is_used, dtype=np.int32) - 1
    alphabet = np.flatnonzero(is_used).astype("<u4").view("<U1")
    return alphabet, Lists.of_sizes(
        alphabet_indices.take(code_points), pc.utf8_length(texts).to_numpy()
    )
