"""Exact token counting with a finite-state transducer, without materializing the tokens.

The transducer reads bytes, each flagged with whether it ends a word. Its state is the bytes read
since the last finalized token boundary (one that later input cannot change), and each transition
emits the number of tokens it finalizes. Texts are split into chunks that are processed in parallel.
A chunk's entry state is not known in advance, so every possible entry state is mapped to an exit
state and a count. The maps for each text are then composed by pointer jumping.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_rows,
)
from flightmill.llm.bpe import apply_bpe_merges
from flightmill.llm.tasks import Columns, with_batch_columns
from flightmill.llm.vocabulary import Vocabulary

CHUNK_BYTES = 128

# An input symbol is a byte value, with this flag added on the last byte of a word.
_WORD_END = 256
_SYMBOLS = 512

# These limits bound worker memory. Evicted transitions are recompiled on demand.
_SLOT_BITS = 22
_KEPT_STATES = 600_000
_STEPS_AT_ONCE = 3_000_000


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, matching the tokenizers library on each full text.

    No BOS or EOS token is added, and a special token string counts as one token. Both counts are 0
    for null or empty text. All rows are preserved, including duplicates, and there is no shuffle.
    """
    # Workers cache broadcast values, so compiled transitions are reused across tasks.
    broadcast_transducer = docs.sparkSession.sparkContext.broadcast(
        Transducer(vocabulary)
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        return {"n_tokens": count_batch(broadcast_transducer.value, texts, chunk_bytes)}

    docs_with_size = docs.withColumn(
        "n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    )
    return with_batch_columns(
        docs_with_size, count_batch_tokens, [text], "n_tokens long"
    )


class Transducer:
    """Deterministic token-counting transducer for a vocabulary.

    The full state space would not fit in memory, and real text reaches little of it. Transitions
    are therefore compiled on first use, as in a lazy DFA regex engine.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._pending: list[bytes] = []

    def run(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each range from the start state; return finalized token and pending byte counts."""
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(stops - starts) // _STEPS_AT_ONCE, prepend=-1)
        )
        positions, token_counts, pending_lengths = starts.copy(), *np.zeros(
            (2, len(starts)), np.int64
        )
        states = np.zeros(len(starts), np.uint32)
        for start, end in pairwise([*batch_starts, len(starts)]):
            self._make_room()
            lanes = np.arange(start, end)
            # Each lane (one per range) stalls on a cache miss so transitions compile in bulk.
            while len(
                lanes := self._advance(
                    symbols, lanes, positions, stops, states, token_counts
                )
            ):
                keys = states[lanes] * _SYMBOLS + symbols[positions[lanes]]
                states[lanes], counts = self._learn(keys)
                token_counts[lanes] += counts
                positions[lanes] += 1
            pending_lengths[start:end] = [
                len(self._pending[state]) for state in states[start:end].tolist()
            ]
        return token_counts, pending_lengths

    def _make_room(self) -> None:
        if not 0 < len(self._pending) <= _KEPT_STATES:
            self._pending, self._states = [b""], {b"": 0}
            self._keys, self._targets, self._counts = np.zeros(
                (3, 1 << _SLOT_BITS), np.uint32
            )
            self._keys -= 1

    def _advance(
        self,
        symbols: np.ndarray,
        lanes: np.ndarray,
        positions: np.ndarray,
        stops: np.ndarray,
        states: np.ndarray,
        token_counts: np.ndarray,
    ) -> np.ndarray:
        """Advance lanes in lockstep through cached transitions; return those stalled on a miss."""
        active = lanes[positions[lanes] < stops[lanes]]
        pos, stop, state, total = (
            positions[active],
            stops[active],
            states[active],
            token_counts[active],
        )
        while len(active):
            keys = state * _SYMBOLS + symbols.take(pos, mode="clip")
            slots = _hash_to_slots(keys)
            can_advance = (self._keys[slots] == keys) & (pos < stop)
            state = np.where(can_advance, self._targets[slots], state)
            total += self._counts[slots] * can_advance
            pos += can_advance
            if np.count_nonzero(can_advance) < 0.8 * len(active):
                positions[active], states[active], token_counts[active] = (
                    pos,
                    state,
                    total,
                )
                active, pos, stop, state, total = (
                    a[can_advance] for a in (active, pos, stop, state, total)
                )
        return lanes[positions[lanes] < stops[lanes]]

    def _learn(self, keys: np.ndarray) -> np.ndarray:
        """Compile and cache transitions, evicting any existing entries in their slots."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        compiled = self._compile(unique_keys)
        slots, first_idx = np.unique(_hash_to_slots(unique_keys), return_index=True)
        self._keys[slots], self._targets[slots], self._counts[slots] = (
            unique_keys[first_idx],
            *compiled[:, first_idx],
        )
        return compiled[:, inverse]

    def _compile(self, keys: np.ndarray) -> np.ndarray:
        """Return the target states and token counts of new transitions as a two-row array.

        Regardless of later input, the last token to start in the buffered bytes must start at a
        suffix that is a prefix of some token, and the preceding bytes are encoded independently.
        A token boundary is finalized if it appears for every such candidate split.
        """
        buffers, candidates, candidate_counts = [], [], []
        for key in keys.tolist():
            data = self._pending[key // _SYMBOLS] + (key % _WORD_END).to_bytes(
                1, "little"
            )
            positions = () if key & _WORD_END else range(len(data))
            prefixes = [
                data,
                *(data[:pos] for pos in positions if data[pos:] in self._token_starts),
            ]
            buffers.append(data)
            candidates += prefixes
            candidate_counts.append(len(prefixes))

        encoded = apply_bpe_merges(
            self.vocabulary, Ragged.from_strings(pa.array(candidates, pa.binary()))
        )
        token_offsets = self.vocabulary.tokens.offsets
        ends = lengths_to_offsets(
            token_offsets[encoded.values + 1] - token_offsets[encoded.values]
        )
        buffer_offsets = lengths_to_offsets([len(data) for data in buffers])
        shifts = (
            np.repeat(buffer_offsets[:-1], candidate_counts)
            - ends[encoded.offsets[:-1]]
        )
        boundary_counts = np.bincount(
            ends[1:] - 1 + np.repeat(shifts, encoded.lengths),
            minlength=buffer_offsets[-1],
        )
        is_finalized = boundary_counts == np.repeat(
            candidate_counts, np.diff(buffer_offsets)
        )
        finalized_lengths = np.maximum.reduceat(
            is_finalized * concat_ranges(1, np.diff(buffer_offsets)),
            buffer_offsets[:-1],
        )
        targets = [
            self._state(data[length:])
            for data, length in zip(buffers, finalized_lengths.tolist())
        ]
        return np.array([targets, reduce_rows(is_finalized, buffer_offsets)], np.uint32)

    def _state(self, pending: bytes) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
        return state

    @cached_property
    def _token_starts(self) -> set[bytes]:
        """All non-empty proper prefixes of the vocabulary's tokens."""
        tokens = self.vocabulary.tokens.to_binary().to_pylist()
        return {token[:length] for token in tokens for length in range(1, len(token))}


def count_batch(
    transducer: Transducer, texts: pa.Array, chunk_bytes: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    symbols, word_offsets, text_offsets = _build_input_symbols(
        transducer.vocabulary, texts
    )

    # The end of a word resets every state to the start state. Splitting again at the next word
    # boundary avoids scanning the rest of the chunk once per entry state.
    grid = np.arange(0, len(symbols), chunk_bytes)
    chunk_offsets = np.unique(
        np.r_[grid, word_offsets[word_offsets.searchsorted(grid)], text_offsets]
    )
    offsets_in_word = (
        chunk_offsets
        - word_offsets[word_offsets.searchsorted(chunk_offsets, side="right") - 1]
    )
    map_offsets, counts, exit_states = _build_state_maps(
        transducer, symbols, chunk_offsets, offsets_in_word
    )

    # Each map entry points to an entry in the next chunk's map, or to the end-of-text sentinel.
    next_chunk = parent_indices(np.diff(map_offsets)) + 1
    sentinel = len(counts)
    next_entry = np.where(
        np.isin(chunk_offsets, text_offsets)[next_chunk],
        sentinel,
        map_offsets[next_chunk] + exit_states,
    )
    next_entry = np.append(next_entry, sentinel)
    counts = np.append(counts, 0)
    while np.any(next_entry != sentinel):
        counts = counts + counts[next_entry]
        next_entry = next_entry[next_entry]
    totals = counts[map_offsets[chunk_offsets.searchsorted(text_offsets[:-1])]]
    return np.where(np.diff(text_offsets) > 0, totals, 0)


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return ((keys * 0x9E3779B1) >> (32 - _SLOT_BITS)).astype(np.intp)


def _build_input_symbols(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes with word-end flags, along with their word offsets and text offsets."""
    split = vocabulary.split(Ragged.from_strings(texts))
    words = split.words
    if len(special_idx := split.special_words):
        # Truncate each special token to a single byte so it counts as exactly one token.
        keep_mask = np.ones(len(words.values), bool)
        keep_mask[
            concat_ranges(
                words.offsets[special_idx] + 1, words.lengths[special_idx] - 1
            )
        ] = False
        words = words.keep(keep_mask)
    symbols = words.values.astype(np.uint16)
    symbols[words.offsets[1:] - 1] += _WORD_END
    return symbols, words.offsets, words.offsets[split.firsts]


def _build_state_maps(
    transducer: Transducer,
    symbols: np.ndarray,
    chunk_offsets: np.ndarray,
    offsets_in_word: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset of each chunk's state map, and each entry's token count and exit state.

    When a chunk starts ``offsets_in_word`` bytes into a word, its entry state is a suffix of those
    bytes, identified by its length. Short suffixes are tried first, then longer ones until every
    exit state has an entry in the next chunk's map.
    """
    map_sizes = np.zeros(len(chunk_offsets), np.int64)
    lookback = 16
    results = []
    while True:
        prev_sizes = map_sizes
        map_sizes = np.minimum(offsets_in_word, lookback) + 1
        n_added = (map_sizes - prev_sizes)[:-1]
        chunk_idx = parent_indices(n_added)
        pending_lengths = concat_ranges(prev_sizes[:-1], n_added)
        results.append(
            [
                chunk_idx,
                *transducer.run(
                    symbols,
                    chunk_offsets[chunk_idx] - pending_lengths,
                    chunk_offsets[chunk_idx + 1],
                ),
            ]
        )
        chunk_idx, counts, exit_states = np.concatenate(results, axis=1)
        if np.all(exit_states < map_sizes[chunk_idx + 1]):
            order = np.argsort(chunk_idx, kind="stable")
            return lengths_to_offsets(map_sizes[:-1]), counts[order], exit_states[order]
        lookback *= 2
