"""Pipeline stages that turn raw documents into training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes all of ``docs``. All but the last
preserve the input columns, whatever their names, and empty input produces empty output. Filters are
trained on the labelled documents in ``data_dir``, so documents dropped by an earlier stage still
contribute to training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmill.llm import corpus
from flightmill.llm.learning import select_training_labels
from flightmill.llm.packing import tokenize_and_chunk, pack_chunks
from flightmill.llm.quality import filter_quality, fit_quality
from flightmill.llm.simhash import near_duplicate_groups
from flightmill.llm.substrings import remove_repeated_spans
from flightmill.llm.tasks import text_hash
from flightmill.llm.toxicity import fit_toxicity, score_toxicity

END_OF_DOCUMENT = 0


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker, scoring each row on its own text."""
    labels = select_training_labels(corpus.labels(spark, data_dir), "quality")
    return filter_quality(docs, fit_quality(corpus.documents(spark, data_dir), labels))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    labels = select_training_labels(corpus.labels(spark, data_dir), "toxic")
    model = fit_toxicity(corpus.documents(spark, data_dir), labels)
    return (
        score_toxicity(_wrap_in_struct(docs), model, "row.text")
        .filter(~F.col("toxic"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest ``doc_id``.

    Null and blank texts form one group, and a null ``doc_id`` sorts last. A text with no near
    duplicates is kept, even if its ``doc_id`` is null or shared with another text.
    """
    # A single non-null key lets the deduplication and the join share a shuffle.
    key = F.concat_ws(" ", "doc_id", "text_hash").alias("key")
    canonical_keys = (
        near_duplicate_groups(docs).filter("is_first").select(key).hint("shuffle_hash")
    )
    keyed = docs.select("doc_id", text_hash(), F.struct("*").alias("row")).select(
        key, "row"
    )
    return keyed.dropDuplicates(["key"]).join(canonical_keys, "key").select("row.*")


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and update ``n_chars`` if present.

    A document is dropped if all its words are removed. Null and blank texts are kept.
    """
    metadata = F.col("row").dropFields("text").alias("row")
    wrapped = _wrap_in_struct(docs).select("row.doc_id", "row.text", metadata)
    removed = F.col("n_removed")
    deduped = remove_repeated_spans(wrapped).filter(
        (removed == 0) | (removed < F.col("n_words"))
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(removed > 0, new_length).otherwise(
            columns["n_chars"]
        )
    return deduped.select(*(column.alias(name) for name, column in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its tokens and position."""
    return pack_chunks(chunk_with_checksums(docs))


def chunk_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a sequence, with a token checksum in ``ids_crc32``."""
    chunks = tokenize_and_chunk(docs, corpus.vocabulary(), END_OF_DOCUMENT)
    checksum = F.crc32("tokens").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "tokens")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct so that an operator's output cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"))
