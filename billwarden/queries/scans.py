"""Queries that list, deduplicate, OCR and validate scanned invoice files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billwarden.operators.audit import with_alert_counts
from billwarden.operators.files import file_checksums, invoice_images, repeated_uploads
from billwarden.plans.archive import recognize_archive
from billwarden.plans.stages import STAGES, StagedRun, save_texts
from billwarden.plans.validation import ValidationTables, run_folder_validation
from billwarden.queries.settings import ADDRESSES, CHECKED_AT
from billwarden.services.glyph_ocr import GlyphBackend
from billwarden.services.mail import recording_transport
from billwarden.services.ocr import PLAIN_TEXT_OCR, OcrService
from billwarden.sources.storage import new_run_folder
from billwarden.sources.tables import TableReader


def scan_invoice_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invoice images in the input folder with their size and checksum.

    One row per ``path``. Subfolders, hidden files, empty files and files without an image
    extension are excluded so that unrelated files are not sent to OCR.
    """
    files = invoice_images(TableReader(spark, data_dir).read("invoice_files"))
    return file_checksums(files).select("path", "size_bytes", "content_sha256")


def duplicate_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files re-uploaded under another name, which would be processed and paid twice.

    One row per duplicate. ``original_path`` is the oldest file with identical content, and
    ``group_size`` includes that original.
    """
    return repeated_uploads(
        invoice_images(TableReader(spark, data_dir).read("invoice_files"))
    )


def ocr_folder_to_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on each scan and save its text, recording an ``error`` for unreadable files.

    One row per ``path``, with its ``status`` and ``page_count``. Every line of text ends with a
    line feed. The text is empty if OCR failed.
    """
    files = TableReader(spark, data_dir).read("invoice_files")
    texts = save_texts(spark, files, new_run_folder(spark, "texts"), PLAIN_TEXT_OCR)
    return texts.withColumnRenamed("invoice_id", "path")


def recognize_scanned_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on the archive, including subfolders, processing identical files only once.

    One row per ``path``, with the detected ``file_format``, the text or error, the
    ``lowest_confidence`` of any line and the number of ``attempts``. The ``recognize`` command runs
    the same job with a real OCR service or program.
    """
    files = TableReader(spark, data_dir).read("invoice_files")
    return recognize_archive(
        spark, files, new_run_folder(spark, "readings"), PLAIN_TEXT_OCR
    )


def read_scan_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run glyph-based OCR on every PNG, TIFF and PDF in the archive using the in-house font.

    Uses the same job and output schema as ``recognize_scanned_images``, with ``ocr_glyphs`` as the
    OCR model. A truncated or non-image file fails without affecting the other files.
    """
    tables = TableReader(spark, data_dir)
    glyphs = dict(sorted(tables.read("ocr_glyphs").collect()))
    ocr = OcrService(partial(GlyphBackend, glyphs), per_task=1)
    output_dir = new_run_folder(spark, "readings")
    return recognize_archive(spark, tables.read("scan_archive"), output_dir, ocr)


def validate_invoice_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end-to-end validation and join each file's verdict to its stored audit row and alert.

    One row per ``path``. A file with no extracted name gets code 0 and is written to the rejects
    table instead of the audit table. ``alert_body`` is set only for failure codes.
    """
    tables = TableReader(spark, data_dir)
    output_dir = new_run_folder(spark, "folder-validation")
    validation = run_folder_validation(
        spark,
        tables.read("invoice_files"),
        tables.vendors(),
        output_dir,
        PLAIN_TEXT_OCR,
        recording_transport,
        ADDRESSES,
        CHECKED_AT,
    )
    output_tables = ValidationTables(spark, output_dir, "string")
    return (
        validation.verdicts.join(output_tables.audit.read(), "invoice_id", "left")
        .join(output_tables.outbox.messages.read(), "invoice_id", "left")
        .select(
            col("invoice_id").alias("path"),
            "name",
            "result_code",
            "validation_success",
            "comments",
            col("body").alias("alert_body"),
        )
    )


def run_staged_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through the audit stage, resume it to alert, and return the audit table.

    One row per audited ``path``. The resumed run skips stages whose output is already complete, so
    ``alerts``, the outbox message count, is 1 for a failure and 0 otherwise.
    """
    tables = TableReader(spark, data_dir)
    output_dir = new_run_folder(spark, "staged-validation")
    files = tables.read("invoice_files")
    vendors = tables.vendors()
    inputs = (files, vendors, PLAIN_TEXT_OCR, ADDRESSES, recording_transport)
    StagedRun(spark, output_dir, CHECKED_AT).run(*inputs, stages=STAGES[:-1])
    resumed_run = StagedRun(spark, output_dir, CHECKED_AT)
    resumed_run.run(*inputs)
    audit = resumed_run.records.audit.read()
    outbox = resumed_run.records.outbox.messages.read()
    return with_alert_counts(audit, outbox).withColumnRenamed("invoice_id", "path")
