"""Vectorized, canonical, length-limited Huffman coding for token ids."""

import numpy as np

# The decoder reads 32 bits from a byte boundary, and up to 7 of them can precede the code.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length for each symbol, limited to ``max_bits``.

    Uses package-merge (Larmore and Hirschberg, 1990). When counts tie, the earlier symbol never
    gets the shorter code. If there is only one symbol, it gets a one-bit code.
    """
    symbol_count = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or symbol_count > 1 << max_bits:
        raise ValueError(
            f"{symbol_count} ids cannot be coded with a limit of {max_bits} bits."
        )
    if symbol_count <= 1:
        return np.ones(symbol_count, np.int64)
    count_order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[count_order]
    merged, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, merged[:-1:2] + merged[1::2]])
        weight_order = np.argsort(weights, kind="stable")
        merged = weights[weight_order]
        leaf_masks.append(weight_order < symbol_count)

    lengths = np.zeros(symbol_count, np.int64)
    selected_count = 2 * symbol_count - 2
    for is_leaf in reversed(leaf_masks):
        leaf_count = int(is_leaf[:selected_count].sum())
        lengths[count_order[:leaf_count]] += 1
        selected_count = 2 * (selected_count - leaf_count)
    return lengths


class CanonicalCode:
    """A canonical Huffman code that assigns codewords to ``ids`` by code length, then by value.

    Bits are written most significant first. The bit offset of every ``block_tokens``-th id is
    recorded as a checkpoint, so each block can be decoded independently.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, block_tokens: int):
        canonical_order = np.lexsort((ids, lengths))
        ids = ids[canonical_order]
        lengths = lengths[canonical_order]
        self._block_tokens = block_tokens
        self._bits = int(lengths.max(initial=1))

        # A code of length n occupies 2 ** (bits - n) consecutive entries in the decoding table.
        entry_counts = 1 << (self._bits - lengths)
        self._id_at = np.repeat(ids.astype(np.uint32), entry_counts)
        self._length_at = np.repeat(lengths.astype(np.uint8), entry_counts)

        self._length_of = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._length_of[ids] = lengths
        self._left_aligned = np.zeros(len(self._length_of), np.uint64)
        table_offsets = (np.cumsum(entry_counts) - entry_counts).astype(np.uint64)
        self._left_aligned[ids] = table_offsets << (64 - self._bits)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode non-empty ``ids`` and return the zero-padded bit stream and its checkpoints."""
        lengths = self._length_of.take(ids)
        offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        shifted_codes = self._left_aligned.take(ids) >> (offsets & 31)
        # A code that starts in one 32-bit word ends in that word or the next.
        word_starts = np.searchsorted(
            offsets, np.arange(0, offsets[-1] + 1, 32, np.uint64)
        )
        word_pairs = np.bitwise_or.reduceat(shifted_codes, word_starts)
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        return words.astype(">u4").tobytes(), offsets[:: self._block_tokens].astype(
            np.int64
        )

    def decode(self, stream: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode the first ``count`` ids of the blocks at ``checkpoints``.

        Decoding is vectorized across blocks.
        """
        padded = stream + bytes(4 * self._block_tokens + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        offsets = np.array(checkpoints, np.int64)
        mask = (1 << self._bits) - 1
        blocks = np.empty((self._block_tokens, len(offsets)), np.uint32)
        for row in blocks:
            table_index = (
                windows.take(offsets >> 3) >> (32 - self._bits - (offsets & 7))
            ) & mask
            row[:] = self._id_at.take(table_index)
            offsets += self._length_at.take(table_index)
        return blocks.T.ravel()[:count]
