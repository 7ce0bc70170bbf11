"""Byte-level BPE vocabulary and pre-tokenization."""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from flightmill.llm.arrays import Ragged, concat_ranges
from flightmill.llm.text import SPACE, classify_characters, is_continuation

NO_MERGE = np.iinfo(np.int32).max

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@dataclass(frozen=True)
class PreTokenizedBatch:
    """A batch of texts split into words. BPE merges never cross word boundaries.

    The words of text ``t`` start at index ``firsts[t]``. ``special_words`` holds the word indices
    of the special tokens, and ``special_ids`` their token ids.
    """

    words: Ragged
    firsts: np.ndarray
    special_words: np.ndarray
    special_ids: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of every token, and a merge lookup table sorted by token pair."""

    tokens: Ragged
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Only the calling process needs access to it.

        Raises ValueError if the tokenizer is not plain byte-level BPE.
        """
        spec = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in specials.items()}
        tokens = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        left, right, merged = merges.T
        creation_rank = np.full(len(tokens), -1)
        np.maximum.at(creation_rank, merged, np.arange(len(merged)))
        if np.any(
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merged))
        ):
            raise ValueError(
                f"{path} has a merge that ranks before the making of its parts"
            )
        keys = left * len(tokens) + right
        order = np.argsort(keys).astype(np.int32)
        byte_ids = np.array([vocab[character] for character in alphabet], np.int32)
        return cls(
            Ragged.from_strings(tokens),
            byte_ids,
            keys[order],
            order,
            merged.astype(np.int32),
            specials,
        )

    @cached_property
    def longest_token(self) -> int:
        """The length of the longest token, in bytes."""
        return int(self.tokens.lengths.max())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each id pair's merge rank by binary search, returning NO_MERGE if absent."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        idx = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(self.pair_keys[idx] == keys, self.pair_ranks[idx], NO_MERGE)

    def split(self, texts: Ragged) -> PreTokenizedBatch:
        """Pre-tokenize texts into words, keeping each special token as a single word."""
        starts, ends, special_ids = self._find_specials(texts)
        text_boundaries = texts.edges()
        text_boundaries[starts] = text_boundaries[ends] = True
        word_boundaries = _find_word_boundaries(texts.values, text_boundaries)
        word_boundaries[concat_ranges(starts + 1, ends - starts - 1)] = False
        offsets = np.flatnonzero(word_boundaries)
        first_words = offsets.searchsorted(texts.offsets)
        special_words = offsets.searchsorted(starts)
        return PreTokenizedBatch(
            Ragged(texts.values, offsets), first_words, special_words, special_ids
        )

    def _find_specials(self, texts: Ragged) -> np.ndarray:
        data, matches = texts.values.tobytes(), []
        if present := [token for token in self.specials if token in data]:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(present, key=len, reverse=True)))
            )
            for start, end in pairwise(texts.offsets.tolist()):
                for match in pattern.finditer(data, start, end):
                    matches.append((*match.span(), self.specials[match[0]]))
        return np.array(matches, np.int64).reshape(-1, 3).T


def _find_word_boundaries(data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the byte-level pre-tokenizer's word boundaries, given ``text_boundaries``.

    A word is a contraction, a run of letters, numbers or other symbols with at most one leading
    space, or a run of whitespace. A whitespace run excludes its last character if a word follows.
    """
    char_classes = classify_characters(data)
    class_changes = (char_classes[1:] != char_classes[:-1]) & ~text_boundaries[1:-1]
    word_boundaries = text_boundaries.copy()
    word_boundaries[1:-1] |= class_changes & (data[:-1] != ord(" "))
    last_space_idx = np.flatnonzero(class_changes & (char_classes[:-1] == SPACE))
    while (is_mid_char := is_continuation(data[last_space_idx])).any():
        last_space_idx -= is_mid_char
    word_boundaries[last_space_idx] = True

    apostrophes = np.flatnonzero((data == ord("'")) & word_boundaries[:-1])
    for suffix in CONTRACTIONS:
        idx = apostrophes
        for offset, letter in enumerate(suffix, 1):
            idx = idx[~text_boundaries[idx + offset]]
            idx = idx[data[idx + offset] == letter]
        word_boundaries[idx + 1], word_boundaries[idx + 1 + len(suffix)] = False, True
    return word_boundaries


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to 256 and up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(256, 512))
    return [chr(byte if byte in visible else next(replacements)) for byte in range(256)]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    )
