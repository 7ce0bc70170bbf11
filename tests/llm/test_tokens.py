"""Test token encoding, decoding and counting against the ``tokenizers`` library."""

import json
import random
from hashlib import sha256
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightmill.llm import queries, token_counts
from flightmill.llm.bpe import decode_tokens, encode_batch, encode_texts
from flightmill.llm.token_counts import Transducer, count_batch, count_tokens
from flightmill.llm.vocabulary import Vocabulary
from tests.llm.support import index_by_id, documents, generate_text, read_table_rows

FRAGMENTS = [
    *"'s 't 're 'll 'S ' a e the é 漢字 1 23 ½ ! - = 😀 <| <|endoftext|>".split(),
    *[" ", "  ", "\n", "\r\n", "\t", "\xa0", "　", "\x00", "\x1c", "\x85", "́"],
    # Letters added in recent Unicode versions, which libraries classify inconsistently.
    *["Ᲊ", "꟎", "\U00013460", "\U000323b0"],
]


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    return [
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(3000)),
        "b" + "a" * 5001,
        "-" * 1500,
        " " * 999 + "x",
        "".join(rng.choices(ascii_lowercase, k=5000)),
        "".join(rng.choice("ab-=.0") * rng.randint(1, 300) for _ in range(30)),
    ]


def reference_token_ids(tokenizer, texts) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_bpe_encoding_matches_reference_tokenizer(vocabulary, tokenizer):
    texts = generate_edge_case_texts()
    ids = encode_batch(vocabulary, pa.array(texts)).to_lists().to_pylist()
    assert ids == reference_token_ids(tokenizer, texts)


@pytest.mark.parametrize("chunk_bytes", [3, 17, 128])
def test_counts_are_independent_of_chunk_boundaries(vocabulary, tokenizer, chunk_bytes):
    texts = generate_edge_case_texts()[-300:]
    counts = count_batch(Transducer(vocabulary), pa.array(texts), chunk_bytes)
    assert counts.tolist() == [
        len(ids) for ids in reference_token_ids(tokenizer, texts)
    ]


def test_counts_stay_exact_when_compiled_states_are_evicted(
    vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(token_counts, "_SLOT_BITS", 6)
    monkeypatch.setattr(token_counts, "_KEPT_STATES", 20)
    monkeypatch.setattr(token_counts, "_STEPS_AT_ONCE", 5000)
    texts = generate_edge_case_texts()[:3000]
    counts = count_batch(Transducer(vocabulary), pa.array(texts), 32)
    assert counts.tolist() == [
        len(ids) for ids in reference_token_ids(tokenizer, texts)
    ]


def test_tokens_do_not_cross_text_boundaries(vocabulary, tokenizer):
    texts = ["skipped", "it'", "s <|endof", "text|> ", " ", "a", "a"]
    column = pa.array(texts)[1:]
    expected = reference_token_ids(tokenizer, texts[1:])
    assert encode_batch(vocabulary, column).to_lists().to_pylist() == expected
    assert count_batch(Transducer(vocabulary), column, 4).tolist() == list(
        map(len, expected)
    )


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, vocabulary, tokenizer
):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "no id <|endoftext|>",
        generate_text(1, 60_000),
    ]
    docs_df = documents(spark, texts, [0, 1, 2, 2, None, 5])
    extra_columns = dict.fromkeys(
        ["token_ids", "decoded", "n_tokens", "n_bytes", "other"], F.lit("x")
    )
    encoded_df = encode_texts(
        count_tokens(docs_df.withColumns(extra_columns), vocabulary), vocabulary
    )
    rows = decode_tokens(encoded_df, vocabulary).collect()
    assert len(rows) == len(texts)
    for row, ids in zip(
        rows, reference_token_ids(tokenizer, [row.text for row in rows])
    ):
        assert (row.token_ids, row.n_tokens, row.other) == (ids, len(ids), "x")
        assert (row.decoded, row.n_bytes) == (
            row.text or "",
            len((row.text or "").encode()),
        )


def test_invalid_utf8_is_tokenized_as_replacement_characters(
    spark, vocabulary, tokenizer
):
    # Synthetic input with a truncated multi-byte character.
    docs_df = spark.range(1).select(
        F.lit(b"caf\xc3 au lait").cast("string").alias("text")
    )
    row = encode_texts(count_tokens(docs_df, vocabulary), vocabulary).first()
    ids = tokenizer.encode("caf\N{REPLACEMENT CHARACTER} au lait").ids
    assert (row.token_ids, row.n_tokens) == (ids, len(ids))


def test_handles_empty_dataframe(spark, vocabulary):
    encoded_df = encode_texts(
        count_tokens(documents(spark, []), vocabulary), vocabulary
    )
    assert decode_tokens(encoded_df, vocabulary).collect() == []


def test_decoding_handles_arbitrary_and_invalid_ids(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    sequences = [[rng.randrange(400) for _ in range(6)] for _ in range(300)] + [
        [64, 99_999, 50256]
    ]
    rows = enumerate([*sequences, None, [None, -1, 64]])
    input_df = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    decoded = [
        row.decoded
        for row in sorted(decode_tokens(input_df, vocabulary, "ids").collect())
    ]
    assert decoded == [
        *tokenizer.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer(tokenizer, tmp_path):
    path = tmp_path / "lower.json"
    spec = json.loads(tokenizer.to_str())
    path.write_text(json.dumps(spec | {"normalizer": {"type": "Lowercase"}}))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(path)


def test_token_queries_match_reference_tokenizer(spark, small_dir, tokenizer):
    counts = index_by_id(queries.token_counts(spark, small_dir))
    round_trips = index_by_id(queries.token_round_trips(spark, small_dir))
    docs = read_table_rows(small_dir, "documents")
    assert len(counts) == len(round_trips) == len(docs)
    for doc, ids in zip(
        docs, reference_token_ids(tokenizer, [doc["text"] for doc in docs])
    ):
        text_bytes = doc["text"].encode()
        serialized_ids = ",".join(map(str, ids)).encode()
        assert counts[doc["doc_id"]][1:] == (len(text_bytes), len(ids), len(ids) > 512)
        digests = sha256(serialized_ids).hexdigest(), sha256(text_bytes).hexdigest()
        assert round_trips[doc["doc_id"]][1:] == (len(ids), *digests)
