"""Check queries with exact results against their DuckDB reference SQL."""

import pytest

from billwarden.queries import (
    audit,
    ocr_logs,
    scans,
    scans_sql,
    texts,
    vendors,
)
from tests.support import assert_matches_sql, records


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (scans.ocr_folder_to_texts, scans_sql.RECOGNIZED_TEXTS_SQL),
        (scans.recognize_scanned_images, scans_sql.ARCHIVE_OCR_RESULTS_SQL),
    ],
    ids=["folder", "archive"],
)
def test_ocr_results_match_sql_and_failures_include_error(
    spark, data_dir, query, statement
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop("error"), data_dir, statement)
    assert {(row["status"], bool(row["error"])) for row in records(result_df)} == {
        ("succeeded", False),
        ("failed", True),
    }
