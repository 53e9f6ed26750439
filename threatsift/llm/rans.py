"""Entropy coding with a static range asymmetric numeral system (Duda, 2013; Giesen, 2014).

Symbols are interleaved round-robin across many lanes. Each lane is a coder with its own state,
and all write to one stream of 32-bit words, so one vectorized numpy step advances every lane.
"""

from functools import cached_property

import numpy as np

from threatsift.llm.arrays import sizes_to_offsets

# Frequencies sum to 2^20, which is also the maximum number of distinct symbols.
PRECISION = 20

# Between symbols a state lies in [2^31, 2^63). It begins at the lower bound and decodes back to it.
_STATE_LOWER_BOUND = 1 << 31

_SYMBOLS_PER_LANE = 1024
_MAX_LANES = 4096


class FrequencyTable:
    """Symbol frequencies that sum to 2^PRECISION. Zero-frequency symbols can't be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        if self.frequencies.sum() != 1 << PRECISION:
            raise ValueError(f"frequencies must add up to 2^{PRECISION}")
        self._starts = sizes_to_offsets(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize symbol counts, giving every observed symbol a frequency of at least 1."""
        free_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(
                f"more than 2^{PRECISION} different symbols can't be coded"
            )
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols into the final lane states, where decoding starts, and a word stream."""
        frequencies = self.frequencies[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("a symbol has no share in the frequency table")
        n_lanes = min(1 + len(symbols) // _SYMBOLS_PER_LANE, _MAX_LANES)
        states = np.full(n_lanes, _STATE_LOWER_BOUND)
        word_chunks = [np.empty(0, np.uint32)]
        # rANS is last-in, first-out, so encode in reverse order.
        for offset in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[offset : offset + n_lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
            word_chunks.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            state += (state // frequency) * ((1 << PRECISION) - frequency)
            state += starts[offset : offset + n_lanes]
        return states, np.concatenate(word_chunks[::-1])

    def decode(
        self, states: np.ndarray, words: np.ndarray, n_symbols: int
    ) -> np.ndarray:
        """Decode `n_symbols` symbols from the states and words returned by `encode`."""
        states = states.astype(np.int64)
        symbols = np.empty(n_symbols, np.uint32)
        words_read = 0
        for offset in range(0, n_symbols, len(states)):
            state = states[: n_symbols - offset]
            slot = state & ((1 << PRECISION) - 1)
            symbol = self._symbol_at[slot].astype(np.intp)
            symbols[offset : offset + len(state)] = symbol
            state >>= PRECISION
            state *= self.frequencies[symbol]
            state += slot - self._starts[symbol]
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError(
                "the stream doesn't belong to these states and frequencies"
            )
        return symbols

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        alphabet_size = len(self.frequencies)
        return np.repeat(
            np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)),
            self.frequencies,
        )
