"""Incremental OCR for an archive of scans. A full run may take days and is billed per page.

OCR results are keyed by content hash, so duplicate files are sent to the OCR service only once,
and later runs only submit new or previously failed content.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, max_by, struct

from billwarden import schemas
from billwarden.functions.ocr_pages import has_succeeded, recognized_lines
from billwarden.functions.times import resolve_run_timestamp
from billwarden.operators.files import (
    IMAGE_ENDINGS,
    archived_images,
    checksum,
    file_format,
    files_in_chunks,
)
from billwarden.operators.recognition import assemble_text, recognize
from billwarden.scaling.joins import salted_lookup
from billwarden.services.ocr import OcrService
from billwarden.sources.folders import read_invoice_folder
from billwarden.sources.storage import materialize, require_output_outside_input
from billwarden.sources.stores import ProgressTable

_CONTENT_HASH_COLUMN = "content_sha256"
_OCR_RESULT_COLUMNS = ("status", "page_count", "lowest_confidence", "text", "error")


def recognize_archive(
    spark: SparkSession,
    archive: str | DataFrame,
    output_path: str,
    ocr: OcrService,
    max_attempts: int = 3,
    extensions: Sequence[str] = IMAGE_ENDINGS,
) -> DataFrame:
    """Update the OCR results at ``output_path`` and return each file with its latest result.

    ``archive`` is a folder (read recursively) or a DataFrame of its files. An interruption loses
    only the in-flight tasks of one chunk. Failing content is tried in up to ``max_attempts`` runs.
    """
    if isinstance(archive, str):
        require_output_outside_input(spark, output_path, archive)
        archive = read_invoice_folder(spark, archive, sub_folders=True)
    files = archived_images(archive, extensions)
    format_col = file_format("content").alias("file_format")
    hash_col = checksum("content")
    manifest = materialize(
        files.select("path", format_col, hash_col.alias(_CONTENT_HASH_COLUMN))
    )
    results_table = ProgressTable(spark, output_path, schemas.OCR_RESULT)
    pending_paths = _get_pending_paths(
        manifest, _get_latest_ocr_results(results_table.read()), max_attempts
    )
    for chunk in files_in_chunks(files, pending_paths, ocr.files_per_chunk):
        results_table.append(_read(chunk, ocr))
    return salted_lookup(
        manifest, _get_latest_ocr_results(results_table.read()), [_CONTENT_HASH_COLUMN]
    )


def _get_pending_paths(
    manifest: DataFrame, latest_results: DataFrame, max_attempts: int
) -> DataFrame:
    """Return one ``path`` per content hash that has not succeeded and still has attempts left."""
    finished = latest_results.where(
        has_succeeded("status") | (col("attempts") >= max_attempts)
    )
    unique_files = manifest.groupBy(_CONTENT_HASH_COLUMN).agg(
        F.min("path").alias("path")
    )
    return unique_files.join(finished, _CONTENT_HASH_COLUMN, "left_anti").select("path")


def _read(files: DataFrame, ocr: OcrService) -> DataFrame:
    responses = recognize(
        files.select(checksum("content").alias(_CONTENT_HASH_COLUMN), "content"), ocr
    )
    min_confidence = array_min(recognized_lines("status", "pages")["confidence"])
    texts = assemble_text(responses.withColumn("lowest_confidence", min_confidence))
    return texts.withColumn("read_at", resolve_run_timestamp())


def _get_latest_ocr_results(results: DataFrame) -> DataFrame:
    """Return the latest result and ``attempts`` count per content hash, preferring successes."""
    best_result = max_by(
        struct(*_OCR_RESULT_COLUMNS), struct(has_succeeded("status"), "read_at")
    )
    aggregated = results.groupBy(_CONTENT_HASH_COLUMN).agg(
        best_result.alias("best"), count("*").alias("attempts")
    )
    return aggregated.select(_CONTENT_HASH_COLUMN, "best.*", "attempts")
