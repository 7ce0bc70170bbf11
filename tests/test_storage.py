from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flightmill import execution, storage
from tests.support import get_executed_plan


def session_without_shared_folder(master: str):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_new_folder_returns_unique_paths_under_checkpoint_dir(spark):
    first_path = storage.new_folder(spark, "work")
    second_path = storage.new_folder(spark, "work")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "k8s://host", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_root(session_without_shared_folder(master))


def test_shared_root_falls_back_to_temp_dir_in_local_mode():
    assert Path(
        storage.get_shared_root(session_without_shared_folder("local[2]"))
    ).is_dir()


def test_progress_log_returns_records_newest_first(spark, tmp_path):
    assert storage.ProgressLog(spark, str(tmp_path)).last() == {}
    for number in range(18):
        storage.ProgressLog(spark, str(tmp_path)).append(
            {"number": number, "note": "é"}
        )
        assert storage.ProgressLog(spark, str(tmp_path)).last() == {
            "number": number,
            "note": "é",
        }
    # Simulate a partial record left by an interrupted write.
    (tmp_path / "draft-left-by-a-stop").write_text('{"numb')
    numbers = [
        record["number"]
        for record in storage.ProgressLog(spark, str(tmp_path)).newest_first()
    ]
    assert numbers == list(reversed(range(18)))


def test_staging_folder_is_deleted_on_success_and_kept_on_failure(spark, tmp_path):
    with storage.staging_folder(spark, str(tmp_path)) as success_path:
        storage.make_folder(spark, success_path)
    with pytest.raises(KeyError), storage.staging_folder(
        spark, str(tmp_path)
    ) as failure_path:
        storage.make_folder(spark, failure_path)
        raise KeyError
    assert list(tmp_path.iterdir()) == [Path(failure_path)]


def test_join_side_is_broadcast_only_when_measured_size_is_small(spark, settings):
    def get_join_plan(text_length: int) -> str:
        right_df = spark.range(40).withColumn("text", F.repeat(F.lit("x"), text_length))
        joined_df = spark.range(5).join(
            execution.measure_size(right_df).join_side(), "id"
        )
        return get_executed_plan(joined_df.select("id"))

    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1 << 20)


def test_persisted_preserves_existing_cache(spark):
    cached_df = spark.range(3).persist()
    uncached_df = spark.range(4)
    with execution.persisted(cached_df), execution.persisted(uncached_df, fill=True):
        assert uncached_df.storageLevel.useMemory
    assert cached_df.storageLevel.useMemory and not uncached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    actions = [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, actions)
    assert results == [3]
