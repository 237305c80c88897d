"""Range asymmetric numeral system with a static frequency table, for many interleaved lanes.

A block's symbols are dealt to lanes in turn; all lanes take a step at once as numpy arrays.  States
are 32 bits wide and give off 16 bits at a time, which suits tables that sum to 2 ** 16.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 16
LOWEST = 1 << 16


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Frequencies summing to 2 ** 16, at least 1 for every symbol, in proportion to the counts."""
    size = 1 << SCALE_BITS
    if not 0 < len(counts) <= size:
        raise ValueError(f"a table holds 1 to {size} symbols, not {len(counts)}")
    share = counts / max(1, counts.sum()) * (size - len(counts))
    table = 1 + np.floor(share).astype(np.int64)
    table[np.argmax(counts)] += size - table.sum()
    return table.astype(np.uint32)


class Coder:
    """Encodes and decodes blocks of symbols with one frequency table."""

    def __init__(self, table: np.ndarray):
        self.freq = table.astype(np.uint64)
        self.start = (np.cumsum(self.freq) - self.freq).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))

    def encode(self, symbols: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """The lanes' final states and the 16-bit words they gave off, in the order decoding reads them."""
        states = np.full(lanes, LOWEST, np.uint64)
        words = []
        for at in range((len(symbols) - 1) // lanes * lanes if len(symbols) else -1, -1, -lanes):
            now = symbols[at : at + lanes]
            freq, x = self.freq[now], states[: len(now)]
            full = x >= freq << np.uint64(32 - SCALE_BITS)
            if full.any():
                words.append(x[full].astype(np.uint16))
                x = np.where(full, x >> np.uint64(16), x)
            whole = x // freq
            states[: len(now)] = (whole << np.uint64(SCALE_BITS)) + (x - whole * freq) + self.start[now]
        return states.astype(np.uint32), np.concatenate(words[::-1]) if words else np.zeros(0, np.uint16)

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        states, out, read = states.astype(np.uint64), np.empty(count, np.uint32), 0
        for at in range(0, count, len(states)):
            x = states[: count - at]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            now = self.symbol[slot]
            out[at : at + len(x)] = now
            x = self.freq[now] * (x >> np.uint64(SCALE_BITS)) + slot - self.start[now]
            low = np.flatnonzero(x < LOWEST)
            if len(low):
                x[low] = (x[low] << np.uint64(16)) | words[read : read + len(low)]
                read += len(low)
            states[: len(x)] = x
        if read != len(words) or (states != LOWEST).any():
            raise ValueError("the block is damaged: decoding did not end where encoding began")
        return out
