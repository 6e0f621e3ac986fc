"""Jobs over the OCR service's submission and poll logs."""

from pyspark.sql import DataFrame, SparkSession

from billwarden.operators import ocr_logs
from billwarden.plans.validation import run_response_validation
from billwarden.sources.storage import new_run_folder
from billwarden.sources.tables import TableReader


def resolve_ocr_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each submission's outcome and poll count within the timeout.

    One row per submission. The outcome is ``refused`` if there is no operation id, and ``timeout``
    if no poll returned a terminal status within 120 seconds. Otherwise the first terminal poll
    determines whether it ``succeeded`` or ``failed``.
    """
    return ocr_logs.resolve_operations(*TableReader(spark, data_dir).ocr_logs())


def assemble_ocr_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each finished operation's pages and lines into a single text.

    Uses the earliest poll that is neither ``notStarted`` nor ``running``. Any ``status`` other than
    ``succeeded`` gives an empty text and a ``line_count`` of 0.
    """
    return ocr_logs.extract_operation_texts(
        TableReader(spark, data_dir).read("ocr_polls")
    )


def validate_ocr_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each invoice's latest stored OCR result, without paying for OCR again.

    One row per submitted invoice. A failed retry does not override an earlier success. An invoice
    with no successful result has a null ``operation_id``, gets code 0 and goes to the rejects table.
    """
    tables = TableReader(spark, data_dir)
    output_path = new_run_folder(spark, "response-validation")
    return run_response_validation(*tables.ocr_logs(), tables.vendors(), output_path)


def ocr_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with no successful OCR result, which are the only ones to resubmit.

    One row per invoice that never succeeded within the timeout, with its number of ``attempts``,
    first and last submission times, and ``last_outcome``.
    """
    outcomes = ocr_logs.resolve_submission_outcomes(
        *TableReader(spark, data_dir).ocr_logs()
    )
    return ocr_logs.find_unrecognized_invoices(outcomes)


def ocr_service_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the OCR service's daily volume, outcomes, polling load and latency.

    One row per submission date, for monitoring the provider's SLA. The median and p95 latencies
    are exact and cover successful submissions only.
    """
    return ocr_logs.compute_daily_service_levels(
        resolve_ocr_operations(spark, data_dir)
    )


def low_confidence_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-confidence OCR fields that need manual review before the verdict is trusted.

    One row per operation and ``field`` whose source line has a ``confidence`` below 0.8. A single
    misread digit is enough to cause a false positive.
    """
    return ocr_logs.find_low_confidence_fields(
        TableReader(spark, data_dir).read("ocr_polls")
    )
