"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightmill.llm import queries, stages
from tests.llm.support import documents, generate_text
from tests.support import bag, get_executed_plan

CONFLICTING_COLUMNS = [
    "row",
    "score",
    "keep",
    "toxic",
    "spans",
    "fingerprint",
    "n_words",
    "n_removed",
    "a.b",
]


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    text = generate_text(1, 2000)
    shared_passage = generate_text(2, 60)
    unique_text = generate_text(3, 200)
    input_rows = [
        *[(0, None), (1, ""), (2, text), (2, text), (3, f"{text} more"), (None, text)],
        *[
            (4, f"{shared_passage} {generate_text(4, 200)}"),
            (5, f"{shared_passage}\n{unique_text}"),
            (6, shared_passage),
        ],
        # Synthetic spam and toxic text.
        *[
            (7, "BUY!! NOW!! " * 50),
            (8, f"{generate_text(5, 30)} idiot, stupid loser and moron."),
        ],
    ]
    ids, texts = zip(*input_rows)
    docs = documents(spark, texts, ids).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    expected_dtypes, ids_per_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, medium_dir).checkpoint()
        assert docs.dtypes == expected_dtypes
        ids_per_stage.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
    assert ids_per_stage == [
        [None, 0, 1, 2, 2, 3, 4, 5, 6, 8],
        [None, 0, 1, 2, 2, 3, 4, 5, 6],
        [0, 2, 4, 5, 6],
        [0, 2, 4, 5],
    ]
    assert bag(docs.filter("doc_id = 5")) == {
        (5, unique_text, len(unique_text), *"x" * len(CONFLICTING_COLUMNS)): 1
    }
    assert {row.doc_id for row in stages.pack(spark, docs, medium_dir).collect()} == {
        0,
        2,
        4,
        5,
    }


def test_quality_filter_runs_per_row_without_shuffle(spark, medium_dir):
    # The spam sample is synthetic.
    clean_text = generate_text(1, 200)
    spam = "BUY!! NOW!! " * 50
    docs = documents(spark, [clean_text, spam] * 2, [1, 1, None, None]).checkpoint()
    filtered_df = stages.drop_poor_quality(spark, docs, medium_dir)
    assert bag(filtered_df) == {(1, clean_text): 1, (None, clean_text): 1}
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_deduplication_keeps_one_row_per_group_with_duplicate_or_null_ids(
    spark, small_dir
):
    a, b, c = (generate_text(n, 40) for n in range(3))
    docs = documents(
        spark, [a, a, f"{a} ", b, c, c, f" {c}"], [1, 1, 1, 1, None, None, None]
    )
    docs = docs.withColumns(dict.fromkeys(["key", "text_hash", "is_first"], F.lit("x")))
    deduplicated_df = stages.drop_near_duplicates(spark, docs.checkpoint(), small_dir)
    assert bag(deduplicated_df.withColumn("text", F.trim("text"))) == {
        (doc_id, text, *"xxx"): 1 for doc_id, text in [(1, a), (1, b), (None, c)]
    }
    # Expect one shuffle for the texts and one for the keys of the retained rows.
    assert get_executed_plan(deduplicated_df).count("Exchange") == 2


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, name, stage):
    assert stage(spark, documents(spark, []), small_dir).collect() == [], name


def test_pipeline_excludes_rejected_documents_and_packs_most_others(spark, small_dir):
    def collect_ids(df) -> set[int]:
        return {row.doc_id for row in df.collect()}

    packed_ids = collect_ids(corpus_pipeline.run(spark, small_dir))
    high_quality_ids = collect_ids(
        queries.quality_scores(spark, small_dir).filter("predicted = 1")
    )
    clean_ids = high_quality_ids - collect_ids(
        queries.toxicity_scores(spark, small_dir).filter("predicted = 1")
    )
    assert packed_ids < clean_ids and len(packed_ids) > 0.8 * len(clean_ids)
