"""Results are the same when every Python task is lost once, after it has produced its output and written its files."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest import mock

from pyspark import TaskContext

from tests.comparison import sorted_tuples
from tillbook import build_session
from tillbook.llm import jobs

# For each job, a step of it that must have been lost for the comparison to mean anything.
STEPS = {
    "token_files_round_trip": "write_files",
    "exact_duplicate_report": "_name_runs",
    "near_duplicate_report": "walk",
    "page_texts": "scan_common_prefixes",
    "conversation_trie": "walk_shards",
    "spelling_groups": "select_pivots",
}


def run_calmly_and_with_losses(source: str, folder: Path) -> tuple[dict, dict]:
    """Each job's rows both ways, in a session that retries tasks. A lost step leaves its name in `folder`."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    spark = build_session(
        "local[4,2]", settings | {"spark.sql.warehouse.dir": str(folder / "warehouse")}
    )
    spark.sparkContext.setLogLevel("OFF")
    frame = type(spark.range(0))
    map_in_arrow = frame.mapInArrow

    def map_and_get_lost(rows, step, columns):
        def lost_once(batches):
            yield from step(batches)
            if TaskContext.get().attemptNumber() == 0:
                (folder / step.__name__).touch()
                raise ConnectionError("lost on purpose")

        return map_in_arrow(rows, lost_once, columns)

    def results() -> dict[str, list[tuple]]:
        return {
            name: sorted_tuples(getattr(jobs, name)(spark, source)) for name in STEPS
        }

    calm = results()
    with mock.patch.object(frame, "mapInArrow", map_and_get_lost):
        return calm, results()


def test_lost_tasks_change_no_result(data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    with ProcessPoolExecutor(1, get_context("spawn")) as own_process:
        calm, with_losses = own_process.submit(
            run_calmly_and_with_losses, source, tmp_path
        ).result()
    assert {marker.name for marker in tmp_path.iterdir()} >= set(STEPS.values())
    assert all(calm.values()) and with_losses == calm
