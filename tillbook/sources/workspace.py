"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable
from contextvars import ContextVar
from functools import partial, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import together
from tillbook.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch files abandon dictionary encoding early for ids and timestamps, which makes writes about a third faster.
FAST_PARQUET_OPTIONS = {"parquet.dictionary.page.size": str(64 * 1024)}

_run_folders: dict[tuple[str, str], files.TemporaryFolder] = {}
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_lock = threading.Lock()

# Cleanup callbacks for the tables materialized by the current job, keyed by folder name.
_job_cleanup_callbacks: ContextVar[dict[str, Callable[[], None]]] = ContextVar(
    "made_by_job"
)


def runs_in_one_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return spark.sparkContext.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> files.TemporaryFolder:
    with _lock:
        run_key = (
            spark.sparkContext.applicationId,
            get_shared_folder(spark).rstrip("/"),
        )
        if run_key not in _run_folders:
            _run_folders[run_key] = files.TemporaryFolder(spark, run_key[1])
    return _run_folders[run_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subfolder of the shared folder, which is deleted on exit."""
    return _get_run_folder(spark).new_entry(prefix)[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to the shared folder and read them back.

    This truncates the lineage like a reliable checkpoint. Using Parquet also gives Spark accurate size statistics for
    broadcast decisions and enables column pruning in later steps.
    """
    spark = rows.sparkSession
    path, cleanup = _get_run_folder(spark).new_entry("step")
    rows.write.options(**FAST_PARQUET_OPTIONS).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = _job_cleanup_callbacks.get({})[
        path.rpartition("/")[2]
    ] = cleanup
    return materialized_df


def transfer_ownership(materialized_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Move the cleanup callback of `materialized_df` to `rows`, and return `rows`.

    Discarding `rows` then deletes the materialized table, so `rows` must be its only reader.
    """
    _cleanup_callbacks[rows] = _cleanup_callbacks.pop(materialized_df)
    return rows


def discard(*dfs: DataFrame) -> None:
    """Delete the files behind `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete, when it returns, every table it materialized that its result does not read."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _job_cleanup_callbacks.set(callbacks := {})
        try:
            result = job(*args, **kwargs)
        finally:
            _job_cleanup_callbacks.reset(token)
        for folder in callbacks.keys() - {
            file.split("/")[-2] for file in result.inputFiles()
        }:
            callbacks[folder]()
        return result

    return wrapper


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return together(dfs[0].sparkSession, *(partial(materialize, df) for df in dfs))
