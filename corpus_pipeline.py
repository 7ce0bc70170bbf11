"""Preprocess raw documents into packed training sequences.

Quality and toxicity filters run first, so that deduplication never keeps a low-quality or toxic
document as a near-duplicate cluster's representative or as the only copy of a passage. The
remaining documents are deduplicated, tokenized and packed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from flightmill.llm import corpus, stages
from flightmill.llm.packing import assemble_sequences
from flightmill.llm.tasks import scratch, stored
from flightmill.session import get_cluster_session, get_local_session

STAGES = [
    ("quality", stages.drop_poor_quality),
    ("toxicity", stages.drop_toxic),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.drop_repeated_passages),
    ("packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply STAGES to the documents in a dataset directory and return the final stage's output.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor never
    recomputes an earlier stage. Only the final table is retained after the call returns.
    """
    docs = corpus.documents(spark, data_dir)
    *cleaning_stages, (final_name, final_stage) = STAGES
    with scratch(spark, "pipeline") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, data_dir))
        return stored(final_stage(spark, docs, data_dir), final_name)


def write_sequences(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Run the pipeline and write the padded sequences to a new Parquet directory."""
    assemble_sequences(run(spark, data_dir), stages.END_OF_DOCUMENT).write.parquet(
        output_dir
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    options = parser.parse_args()
    with (
        get_local_session(options.local) if options.local else get_cluster_session()
    ) as spark:
        write_sequences(spark, options.data, options.output)


if __name__ == "__main__":
    main()
