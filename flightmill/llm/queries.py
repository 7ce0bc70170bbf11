"""Queries that run each corpus operator on a full dataset table, hashing large output values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmill.llm import corpus, stages
from flightmill.llm.bpe import decode_tokens, encode_texts
from flightmill.llm.extraction import extract_main_text
from flightmill.llm.hamming_search import nearest_codes, with_sign_codes
from flightmill.llm.learning import is_held_out, select_training_labels
from flightmill.llm.packing import pack_chunks
from flightmill.llm.quality import fit_quality, score_quality
from flightmill.llm.simhash import near_duplicate_groups
from flightmill.llm.substrings import remove_repeated_spans
from flightmill.llm.token_counts import count_tokens
from flightmill.llm.toxicity import fit_toxicity, score_toxicity
from flightmill.llm.vantage_search import nearest_vectors

TOKEN_LIMIT = 512


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in characters."""
    extracted = extract_main_text(corpus.pages(spark, data_dir))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed TOKEN_LIMIT."""
    counts = count_tokens(corpus.documents(spark, data_dir), corpus.vocabulary())
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality; held-out documents show how well the ranker generalises."""
    docs = corpus.documents(spark, data_dir)
    ranker = fit_quality(
        docs, select_training_labels(corpus.labels(spark, data_dir), "quality")
    )
    return score_quality(docs, ranker).select(*_decision_columns("keep"), "strength")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_chunks(
        stages.chunk_with_checksums(corpus.documents(spark, data_dir)).drop("tokens")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, listing toxic spans as ``start-end`` character offsets."""
    docs = corpus.documents(spark, data_dir)
    model = fit_toxicity(
        docs, select_training_labels(corpus.labels(spark, data_dir), "toxic")
    )
    spans = F.transform(
        "spans", lambda span: F.concat_ws("-", span["start"], span["end"])
    )
    offsets = F.array_join(spans, ",").alias("offending_offsets")
    return score_toxicity(docs, model).select(*_decision_columns("toxic"), offsets)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates, and hash the remaining words."""
    deduped = remove_repeated_spans(corpus.documents(spark, data_dir))
    normalised = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised).alias("kept_sha256")
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours of every 50th embedding by sign-code Hamming distance."""
    embeddings = corpus.embeddings(spark, data_dir)
    queries = embeddings.filter(F.col("vec_id") % 50 == 0)
    return nearest_codes(with_sign_codes(queries), with_sign_codes(embeddings))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = corpus.vocabulary()
    encoded = encode_texts(corpus.documents(spark, data_dir), vocabulary)
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode_tokens(encoded.select("doc_id", "token_ids"), vocabulary).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        _sha256(ids_csv).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th embedding by inner product."""
    embeddings = corpus.embeddings(spark, data_dir)
    return nearest_vectors(embeddings.filter(F.col("vec_id") % 20 == 0), embeddings)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ``doc_id`` in its group."""
    groups = near_duplicate_groups(corpus.documents(spark, data_dir))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def _decision_columns(decision_col: str) -> list[Column | str]:
    predicted = F.col(decision_col).cast("int").alias("predicted")
    return ["doc_id", is_held_out().alias("held_out"), "score", predicted]


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


REPEATED_PASSAGES_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, place, true AS opens
    FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
    SELECT doc_id, place, word,
           count(opens) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM placed LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
         AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAREST_SIGN_CODES_SQL = """
WITH codes AS (
    SELECT vec_id, (len(embedding) + 7) // 8 AS width,
           list_filter(range(1, len(embedding) + 1), lambda i: embedding[i] > 0) AS ones
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)) AS distance
    FROM codes q JOIN codes c ON q.width = c.width AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank,
       vec_id, distance::INT AS distance
FROM distances QUALIFY rank <= 10
"""
