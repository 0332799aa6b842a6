"""Elias-Fano encoding of sorted integers, about `2 + log2(max / count)` bits each (Elias, 1974)."""

import struct

import numpy as np

from dataproof.llm.support.arrays import lengths_to_offsets

# Header fields: value count, low bits per value and number of high-bit blocks.
_HEADER_FORMAT = "<IBI"
_BLOCK_BITS = 256


def encode_ascending(values: np.ndarray) -> bytes:
    """Encode ascending integers as a header, select directory, high bits and low bits.

    Low bits are stored verbatim. The value at index `i` sets bit `i + (value >> low_width)` of the
    high bits. The directory stores a 32-bit count of the set bits preceding each block.
    """
    values = values.astype("<u8")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    num_blocks = (count + (max_value >> low_width)) // _BLOCK_BITS + 1
    high_bits = np.zeros((num_blocks, _BLOCK_BITS), bool)
    high_bits.flat[(values >> low_width).view(np.int64) + np.arange(count)] = True
    low_bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)[
        :, :low_width
    ]
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, count, low_width, num_blocks),
            lengths_to_offsets(high_bits.sum(1))[:-1].astype("<u4").tobytes(),
            np.packbits(high_bits, bitorder="little").tobytes(),
            np.packbits(low_bits, bitorder="little").tobytes(),
        ]
    )


class EliasFano:
    """Zero-copy reader for the Elias-Fano sequence stored in `data[start:self.end]`."""

    def __init__(self, data: bytes, start: int = 0) -> None:
        self._count, self._low, num_blocks = struct.unpack_from(
            _HEADER_FORMAT, data, start
        )
        directory_offset = start + struct.calcsize(_HEADER_FORMAT)
        high_offset = directory_offset + 4 * num_blocks
        low_offset = high_offset + num_blocks * _BLOCK_BITS // 8
        self.end = low_offset + (self._count * self._low + 7) // 8
        buffer = np.frombuffer(data, np.uint8)
        self._set_before = buffer[directory_offset:high_offset].view("<u4")
        self._high_bits = buffer[high_offset:low_offset].reshape(num_blocks, -1)
        self._low_bits = buffer[low_offset : self.end]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(np.array([index]))[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` as uint64. Each lookup decodes only one block."""
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"There are {self._count} numbers.")
        block_idx = (
            np.searchsorted(self._set_before, indices.astype(np.uint32), "right") - 1
        )
        bits = np.unpackbits(self._high_bits[block_idx], axis=1, bitorder="little")
        rank_in_block = indices - self._set_before[block_idx]
        offset_in_block = (
            bits.cumsum(1, dtype=np.int16) > rank_in_block[:, None]
        ).argmax(1)
        high = (block_idx * _BLOCK_BITS + offset_in_block - indices).view(np.uint64)
        bit_positions = indices[:, None] * self._low + np.arange(self._low)
        low_bits = (self._low_bits[bit_positions >> 3] >> (bit_positions & 7) & 1).view(
            np.uint64
        )
        return high << self._low | (
            low_bits << np.arange(self._low, dtype=np.uint64)
        ).sum(1)
