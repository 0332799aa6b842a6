"""Split a batch of texts into words and hash them without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dataproof.llm.support.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans: word `i` is `data[starts[i]:][:lengths[i]]`; text `t` starts at word `offsets[t]`."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self, indices: np.ndarray | slice) -> list[bytes]:
        """Return the selected words as byte strings."""
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [self.data[start : start + length] for start, length in spans]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def load(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

        hashes = mix64(
            load(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = mix64(
            load(
                self.starts[word_idx] + byte_offsets,
                self.lengths[word_idx] - byte_offsets,
            )
        )
        positional_hashes = mix64(
            chunk_hashes + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] += np.add.reduceat(
            positional_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts on ASCII `separators`, which must include the space. A null text has no words.

    If `lower` is set, ASCII letters are lowercased first.
    """
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()), " ", null_handling="replace"
    )
    values, text_offsets = from_binary(padded, np.uint8)
    data = values.tobytes() + b" " * 8
    data = data.lower() if lower else data
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    offsets = np.searchsorted(starts, text_offsets)
    return Words(data, text_offsets + 1, starts, boundaries[1::2] - starts, offsets)
