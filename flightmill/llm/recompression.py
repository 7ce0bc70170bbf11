"""Recompression of word sequences, mapping equal passages to equal symbols at any position.

Each round replaces every run of one symbol with a new symbol, then partitions the alphabet into
left and right symbols and replaces every left-right pair. A symbol is identified by a hash of what
it replaces, and one bit of that hash picks its side, so tasks agree without a shared dictionary.

Symbols near a passage boundary depend on the surrounding text. Each symbol therefore tracks its
context, the range of words that determined it. The symbols whose context lies within a window are
the same in every copy of that window, and the highest-priority one is the window's anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from flightmill.llm.arrays import changes, hash_pair

_LENGTH_BITS = 4

# Symbols of this many words rarely match by chance. Longer ones would each anchor fewer windows.
_MIN_ANCHOR_WORDS = 10


@dataclass(frozen=True)
class Symbols:
    """Symbol ``i`` covers words ``starts[i]:ends[i]``; its context is ``lows[i]:highs[i]``."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(values[indices] for values in vars(self).values()))


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of the ``window`` words starting at each position in ``word_hashes``.

    An anchor depends only on its window, so texts can be concatenated without separators. Longer
    symbols take priority, then larger hashes; a window with no symbol falls back to its first word.
    """
    # Sparse table: a level-r entry spans 2**r consecutive windows, so two entries cover any range.
    table = np.zeros((window.bit_length(), len(word_hashes)), np.uint64)
    table[0] = word_hashes >> _LENGTH_BITS
    floor_log2 = np.array(
        [0, *(count.bit_length() - 1 for count in range(1, window + 1))]
    )
    for symbols in iter_new_symbols(word_hashes, window):
        lengths = np.minimum(symbols.ends - symbols.starts, _MIN_ANCHOR_WORDS).astype(
            np.uint64
        )
        priority = lengths << (64 - _LENGTH_BITS) | symbols.names >> _LENGTH_BITS
        start = np.maximum(symbols.highs - window, 0)
        stop = symbols.lows + 1
        levels = floor_log2[stop - start]
        for offset in (start, stop - (1 << levels)):
            np.maximum.at(
                table.reshape(-1), levels * len(word_hashes) + offset, priority
            )
    for level in range(len(table) - 1, 0, -1):
        half = 1 << (level - 1)
        children = table[level - 1]
        np.maximum(children, table[level], out=children)
        np.maximum(children[half:], table[level][:-half], out=children[half:])
    return table[0]


def iter_new_symbols(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each step's new symbols whose context fits in a window, until no context fits."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    for side_bit in range(64):
        if not np.any((symbols.lows >= 0) & (symbols.highs - symbols.lows <= window)):
            return
        symbols, runs = _compress_runs(symbols, word_hashes)
        symbols, pairs = _compress_pairs(symbols, side_bit)
        for new in (runs, pairs):
            yield new.take(
                np.flatnonzero((new.lows >= 0) & (new.highs - new.lows <= window))
            )


def _compress_runs(old: Symbols, word_hashes: np.ndarray) -> tuple[Symbols, Symbols]:
    """Collapse each run into one symbol; return the compressed sequence and the new symbols."""
    first = np.flatnonzero(changes(old.names))
    last = np.append(first[1:], len(old.names)) - 1
    starts, ends = old.starts[first], old.ends[last]

    # One word of context usually distinguishes a neighbour; otherwise include its whole context.
    lows = np.minimum(old.lows, old.starts - 1)
    highs = np.maximum(old.highs, old.ends + 1)
    ambiguous = np.flatnonzero(~changes(word_hashes[old.ends - 1]))
    lows[ambiguous] = old.lows[ambiguous - 1]
    ambiguous = np.flatnonzero(~changes(word_hashes[old.starts]))
    highs[ambiguous - 1] = old.highs[ambiguous]

    hashes = old.names[first]
    runs = np.flatnonzero(last > first)
    hashes[runs] = hash_pair(hashes[runs], (last[runs] - first[runs]).view(np.uint64))
    new = Symbols(hashes, starts, ends, lows[first], highs[last])
    return new, new.take(runs)


def _compress_pairs(old: Symbols, side_bit: int) -> tuple[Symbols, Symbols]:
    """Merge adjacent left-right pairs; return the compressed sequence and the new symbols."""
    is_right = (old.names & np.uint64(1 << side_bit)) != 0
    first = np.flatnonzero(np.append(True, is_right[:-1] | ~is_right[1:]))
    last = np.append(first[1:], len(is_right)) - 1

    # A left symbol's context includes the next symbol, and a right symbol's the previous one.
    ctx_start = first - is_right[first]
    lows = old.lows.take(ctx_start, mode="clip")
    highs = old.highs.take(ctx_start + 1, mode="clip")

    hashes = old.names[first]
    pairs = np.flatnonzero(last > first)
    hashes[pairs] = hash_pair(hashes[pairs], old.names[last[pairs]])
    new = Symbols(hashes, old.starts[first], old.ends[last], lows, highs)
    return new, new.take(pairs)
