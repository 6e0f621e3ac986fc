"""Atomic, versioned writes to a folder, without deletes or renames.

Each write goes to the next numbered subfolder and is committed once its ``_SUCCESS`` marker exists.
Until then readers see the previous version, so partial output of an aborted write is never visible.
Assumes a single writer per folder. Cleanup of old versions is left to the storage retention policy.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import SparkSession

from billwarden.sources.storage import glob_paths, touch

_VERSION_GLOB = "v" + "[0-9]" * 8
_SUCCESS_MARKER = "_SUCCESS"

WriteFn = Callable[[str], object]


def list_committed_versions(
    spark: SparkSession, folder: str, within: str = ""
) -> list[str]:
    """List committed versions in ``folder`` or its subfolders matching ``within``, oldest first."""
    markers = glob_paths(
        spark, folder, posixpath.join(within, _VERSION_GLOB, _SUCCESS_MARKER)
    )
    return [posixpath.dirname(marker) for marker in markers]


def get_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or ``None`` if there is none."""
    return max(list_committed_versions(spark, folder), default=None)


def list_all_versions(spark: SparkSession, folder: str) -> list[str]:
    """List all versions in ``folder``, including uncommitted ones."""
    return glob_paths(spark, folder, _VERSION_GLOB)


def publish(spark: SparkSession, folder: str, write_fn: WriteFn) -> str:
    """Write the next version with ``write_fn``, commit it and return its path."""
    version_numbers = [
        int(posixpath.basename(path)[1:]) for path in list_all_versions(spark, folder)
    ]
    version_path = f"{folder}/v{max(version_numbers, default=0) + 1:08d}"
    write_fn(version_path)
    # Spark normally writes this marker itself, but the cluster config can disable that.
    touch(spark, f"{version_path}/{_SUCCESS_MARKER}")
    return version_path


def publish_if_absent(spark: SparkSession, folder: str, write_fn: WriteFn) -> str:
    """Return the current version's path, publishing one with ``write_fn`` if none exists."""
    return get_current_version(spark, folder) or publish(spark, folder, write_fn)
