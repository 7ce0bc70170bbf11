"""Byte-pair encoding (BPE) and decoding, with merges vectorized over a batch's distinct words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightmill.llm.arrays import Ragged
from flightmill.llm.tasks import Columns, with_batch_columns
from flightmill.llm.vocabulary import NO_MERGE, Vocabulary


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column matching the tokenizers library's encoding of each full text.

    No start or end tokens are added, and special token strings in the text map to their ids. Null
    or empty text yields an empty list. All rows are kept, including duplicates, with no shuffle.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> Columns:
        return {"token_ids": encode_batch(broadcast_vocab.value, texts).to_lists()}

    return with_batch_columns(docs, encode, [text_col], "token_ids array<int>")


def decode_tokens(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each token id list, including special tokens.

    A null list decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8, such
    as at the ends of a truncated sequence, is replaced with U+FFFD.
    """
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode(id_lists: pa.Array) -> Columns:
        ids = Ragged.from_lists(id_lists)
        valid_ids = ids.keep(
            (ids.values >= 0) & (ids.values < len(broadcast_tokens.value))
        )
        data = (
            broadcast_tokens.value.take(valid_ids.values)
            .joined(valid_ids.offsets)
            .to_binary()
        )
        try:
            return {"decoded": data.cast(pa.string())}
        except pa.ArrowInvalid:
            return {
                "decoded": pa.array(
                    [row.decode(errors="replace") for row in data.to_pylist()]
                )
            }

    return with_batch_columns(docs, decode, [ids_col], "decoded string")


def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> Ragged:
    """Return the token ids of each text, encoding each distinct word in the batch only once."""
    pretokenized = vocabulary.split(Ragged.from_strings(texts))
    words = pretokenized.words.to_binary().dictionary_encode()
    word_tokens = apply_bpe_merges(vocabulary, Ragged.from_strings(words.dictionary))

    special_indices = np.arange(len(pretokenized.special_ids))
    lookup_indices = words.indices.to_numpy().astype(np.int64)
    lookup_indices[pretokenized.special_words] = len(word_tokens) + special_indices
    lookup_table = Ragged(
        np.concatenate([word_tokens.values, pretokenized.special_ids], dtype=np.int32),
        np.concatenate(
            [word_tokens.offsets, word_tokens.offsets[-1] + 1 + special_indices]
        ),
    )
    return lookup_table.take(lookup_indices).joined(pretokenized.firsts)


def apply_bpe_merges(vocabulary: Vocabulary, words: Ragged) -> Ragged:
    """Convert each word's bytes to token ids by applying BPE merges.

    The symbols of all words share one flat array. Each iteration merges every word's lowest-rank
    pairs, looks up ranks only for new pairs, and moves words with no merges left to the result.
    """
    result = np.full(len(words.values), -1, np.int32)
    symbols = vocabulary.byte_ids[words.values]
    positions = np.arange(len(result))
    is_word_start = words.edges()[:-1]
    is_new = np.ones(len(result), bool)
    ranks = np.empty(len(result), np.int32)
    while len(symbols):
        ranks[is_new] = NO_MERGE
        stale_idx = np.flatnonzero((is_new[:-1] | is_new[1:]) & ~is_word_start[1:])
        ranks[stale_idx] = vocabulary.ranks(symbols[stale_idx], symbols[stale_idx + 1])

        merge_idx, is_active = _select_merge_pairs(
            ranks, is_word_start, vocabulary.longest_token
        )
        finished_idx = np.flatnonzero(~is_active)
        result[positions[finished_idx]] = symbols[finished_idx]
        symbols[merge_idx] = vocabulary.merged_ids[ranks[merge_idx]]
        is_new = np.zeros(len(symbols), bool)
        is_new[merge_idx], is_active[merge_idx + 1] = True, False
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        positions = positions[active_idx]
        ranks = ranks[active_idx]
        is_word_start = is_word_start[active_idx]
        is_new = is_new[active_idx]
    return Ragged(result, words.offsets).keep(result >= 0)


def _select_merge_pairs(
    ranks: np.ndarray, is_word_start: np.ndarray, max_token_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs to merge and a mask of symbols whose word has merges left.

    No token is longer than ``max_token_len``, so a pair can only be preempted by a lower-rank pair
    within that distance. Very long words are therefore split into blocks that merge in parallel.
    """
    is_block_start = is_word_start.copy()
    is_block_start[::max_token_len] = True
    block_starts = np.flatnonzero(is_block_start)
    block_min = np.minimum.reduceat(ranks, block_starts)
    first_blocks = np.flatnonzero(is_word_start[block_starts])
    later_blocks = np.flatnonzero(~is_word_start[block_starts])
    local_min = block_min.copy()
    local_min[later_blocks] = np.minimum(
        local_min[later_blocks], block_min[later_blocks - 1]
    )
    local_min[later_blocks - 1] = np.minimum(
        local_min[later_blocks - 1], block_min[later_blocks]
    )
    local_min[local_min == NO_MERGE] = -1
    candidates = np.flatnonzero(
        ranks == np.repeat(local_min, np.diff(block_starts, append=len(ranks)))
    )

    # Pairs overlap in a run of identical symbols, so merge every other pair from the run's start.
    run_starts = np.maximum.accumulate(
        np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
    )
    is_run_aligned = is_word_start[run_starts] | (
        ranks[run_starts - 1] != ranks[run_starts]
    )
    word_has_merges = np.minimum.reduceat(block_min, first_blocks) != NO_MERGE
    is_active = np.repeat(
        word_has_merges, np.diff(block_starts[first_blocks], append=len(ranks))
    )
    return candidates[is_run_aligned & ((candidates - run_starts) & 1 == 0)], is_active
