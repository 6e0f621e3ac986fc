"""Shared storage utilities: working folders, checkpoints and Hadoop file system operations."""

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from billwarden.session import temporary_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    It must be configured, except in local mode, which defaults to a temp folder removed on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="billwarden-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for the outputs of one run."""
    return qualify_path(
        spark, f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, so the optimizer has accurate size statistics.

    Spark estimates join and aggregation output sizes from their inputs. Materializing a small
    lookup table first lets Spark plan a broadcast join up front and avoid shuffling the large side.

    The table is deleted when the enclosing ``scratch_scope`` exits, or otherwise on program exit.
    """
    table_df, folder = _write_table(rows)
    _tables_in_scope.get([]).append(folder)
    return table_df


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``materialize_with_stats``, and delete the table on exit."""
    table_df, folder = _write_table(rows)
    try:
        yield table_df
    finally:
        _remove_table(rows.sparkSession, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize_with_stats`` created within the context.

    Long-running jobs wrap each batch in a scope. Results must be written before the scope exits.
    """
    token = _tables_in_scope.set(table_folders := [])
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for folder in table_folders:
            _remove_table(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def require_output_outside_input(
    spark: SparkSession, output_path: str, input_path: str
) -> None:
    """Raise if the output path is inside the input folder, where a later run would ingest it."""
    output_uri, input_uri = (
        qualify_path(spark, path).rstrip("/") + "/"
        for path in (output_path, input_path)
    )
    if output_uri.startswith(input_uri):
        raise ValueError(
            f"output {output_path} must lie outside the input folder {input_path}"
        )


def _write_table(rows: DataFrame) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    folder = new_run_folder(spark, "table")
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder, compression="zstd")
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder)), folder


def _remove_table(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``, which must come from ``_write_table`` in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
