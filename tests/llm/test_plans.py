"""Tests for the physical plan properties and temporary data cleanup that large runs depend on."""

import re
from pathlib import Path

import pytest

from flightmill import storage
from flightmill.llm import queries
from flightmill.llm.substrings import repeated_spans
from tests.llm.support import documents, generate_text
from tests.support import get_executed_plan

COLUMNS_READ = {
    queries.page_texts: "page_id:bigint,url:string,html:string",
    queries.token_counts: "doc_id:bigint,text:string",
    queries.token_round_trips: "doc_id:bigint,text:string",
}


@pytest.mark.parametrize("query", COLUMNS_READ, ids=lambda query: query.__name__)
def test_row_wise_query_uses_single_pruned_scan_without_shuffle(
    spark, small_dir, query
):
    plan = get_executed_plan(query(spark, small_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [COLUMNS_READ[query]]
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [queries.nearest_sign_codes, queries.nearest_embeddings]
)
def test_similarity_search_avoids_joins_and_shuffles_only_partial_top_k(
    spark, small_dir, query
):
    plan = get_executed_plan(query(spark, small_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)
    assert not re.search("Join|Cartesian|SinglePartition", plan)


def test_removes_intermediate_tables_from_shared_directory(spark):
    root = Path(storage.get_shared_root(spark))
    existing_markers = set(root.rglob("_SUCCESS"))
    assert (
        repeated_spans(documents(spark, [generate_text(1, 60)] * 3000)).count() == 2999
    )
    [new_marker] = set(root.rglob("_SUCCESS")) - existing_markers
    assert new_marker.parent.name.startswith("repeats-")
