"""Character classification and word splitting over batches of UTF-8 encoded text."""

from dataclasses import dataclass
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from flightmill.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

LETTER, NUMBER, SPACE, OTHER = range(4)

# LOW_BYTES[n] is a bitmask selecting the first n bytes of a little-endian uint64.
LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the class of each byte's character: LETTER, NUMBER, SPACE or OTHER."""
    ascii_classes = bytes(map(_classify_character, range(128))).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    unique_chars, inverse = np.unique(
        sliding_uint64(data)[lead_idx] & LOW_BYTES[widths], return_inverse=True
    )
    char_classes = np.array(
        [_classify_character(encoded) for encoded in unique_chars.tolist()], np.uint8
    )
    classes[concat_ranges(lead_idx, widths)] = np.repeat(char_classes[inverse], widths)
    return classes


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``. The words of text ``t`` start at ``offsets[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray | None = None) -> "Words":
        """Split texts into WORD_PATTERN matches, or runs of bytes set in ``word_mask`` if given."""
        word_mask = _is_non_whitespace(texts.values) if word_mask is None else word_mask
        is_boundary = texts.edges()
        is_boundary[1:-1] |= word_mask[1:] != word_mask[:-1]
        starts = np.flatnonzero(is_boundary[:-1] & word_mask)
        ends = np.flatnonzero(is_boundary[1:] & word_mask) + 1
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64(self.data)
        hashes = mix64(blocks[self.starts] & LOW_BYTES[np.minimum(lengths, 8)])
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        extra_blocks = (
            blocks[self.starts[word_idx] + byte_offsets]
            & LOW_BYTES[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(extra_blocks ^ mix64(byte_offsets)),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
        return mix64(hashes + lengths.view(np.uint64))

    def single_spaced(self) -> Ragged:
        """Return one row per WORD_PATTERN match, each with a single trailing space."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        values = np.full(offsets[-1], ord(" "), np.uint8)
        word_mask = np.ones(len(values), bool)
        word_mask[offsets[1:] - 1] = False
        values[word_mask] = self.data[_is_non_whitespace(self.data)]
        return Ragged(values, offsets)


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@cache
def _classify_character(encoded: int) -> int:
    """Classify a character given as UTF-8 bytes packed into an integer.

    Each Unicode version adds letters, and token IDs must match the version used by the tokenizers
    library. Its pre-tokenizer is therefore probed once per character to see whether it groups the
    character with a letter, a digit or whitespace.
    """
    character = encoded.to_bytes(4, "little").decode()[0]
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, probe in ((LETTER, "a"), (NUMBER, "1"), (SPACE, "\t")):
        if len(pre_tokenizer.pre_tokenize_str(probe + character)) == 1:
            return char_class
    return OTHER
