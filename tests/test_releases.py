from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.comparison import sorted_tuples
from tillbook import Target
from tillbook.sources import files, releases, workspace


def test_publish_is_atomic_and_recovers_after_failure(spark, target):
    store = Target(spark, target)
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException, match="stopped"):
        store.publish(
            {
                "a": spark.range(2),
                "b": spark.range(2).where("assert_true(id < 1, 'stopped') IS NULL"),
            }
        )
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    store.publish({"a": spark.range(3), "b": spark.range(3)})
    assert (store.read("a").count(), store.read("b").count()) == (3, 3)


def test_publish_can_replace_input_table_without_modifying_other_files(spark, target):
    store = Target(spark, target)
    first_release = store.publish({"numbers": spark.range(2)})
    unrelated_file = Path(target, "notes.txt")
    unrelated_file.write_text("keep")
    store.publish({"numbers": store.read("numbers").selectExpr("id + 10 AS id")})
    assert sorted_tuples(store.read("numbers")) == [(10,), (11,)]
    assert sorted_tuples(first_release.read("numbers")) == [(0,), (1,)]
    assert unrelated_file.read_text() == "keep"


def test_batch_append_is_idempotent(spark, target):
    store = Target(spark, target)
    for batch_id in (0, 1, 1):
        store.publish({"numbers": spark.range(batch_id, batch_id + 1)}, batch_id)
    assert sorted_tuples(store.read_appended("numbers")) == [(0,), (1,)]


def test_long_history_is_archived_and_read_without_opening_every_manifest(
    spark, target, monkeypatch
):
    monkeypatch.setattr(releases, "SHELF_SIZE", 2)
    store = Target(spark, target)
    for number in range(7):
        if number == 3:
            with pytest.raises(OSError), store.new_release() as failed_release:
                failed_release.write("numbers", spark.range(100))
                raise OSError("stopped for the test")
        store.publish({"numbers": spark.range(number, number + 1)})
    read_text, read_paths = files.read_text, []
    monkeypatch.setattr(
        files,
        "read_text",
        lambda session, path: read_paths.append(path) or read_text(session, path),
    )
    assert sorted_tuples(store.read_appended("numbers")) == [
        (number,) for number in range(7)
    ]
    assert len(read_paths) == 1 and len(list(Path(target).iterdir())) == 2 + 3
    assert [release.number for release in store.history(before=5)] == [4, 3, 2, 1, 0]


def test_discard_deletes_only_intermediate_tables(spark, target):
    published_df = (
        Target(spark, target).publish({"numbers": spark.range(3)}).read("numbers")
    )
    materialized_df = workspace.materialize(published_df)
    paths = materialized_df.inputFiles()
    workspace.discard(materialized_df, published_df)
    assert paths and not any(files.exists(spark, path) for path in paths)
    assert published_df.count() == 3


def test_job_cleans_up_intermediate_tables_not_used_by_its_result(spark):
    unrelated_df = workspace.materialize(spark.range(1))
    intermediate_dfs = []

    @workspace.frees_scratch
    def job():
        intermediate_dfs.extend(
            workspace.materialize_all(spark.range(2), spark.range(3))
        )
        return intermediate_dfs[1].where("id > 0")

    assert job().count() == 2
    assert [
        files.exists(spark, df.inputFiles()[0])
        for df in (unrelated_df, *intermediate_dfs)
    ] == [True, False, True]


def test_read_before_first_publish_raises(spark, target):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        Target(spark, target).read("numbers")


def test_intermediate_tables_are_written_to_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_folder in path for path in materialized_df.inputFiles())


def test_cluster_never_falls_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={workspace.SHARED_FOLDER_SETTING: "hdfs:///scratch"}, sparkContext=context
    )
    assert workspace.get_shared_folder(configured_spark) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
