"""Tests for the OCR job and its backends, using fake services that simulate failures."""

import io
import json
import struct
import sys
import time
import urllib.request
import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from billwarden.queries.scans import read_scan_archive
from billwarden.services.glyph_ocr import GlyphBackend
from billwarden.services.shipping import register_pickle_by_value
from tests.support import records, rows, read_table_rows

register_pickle_by_value(__name__)


class ScriptedBackend:
    """Fake OCR backend that simulates the scenario named by the file content."""

    def submit(self, content):
        if content == b"refuse":
            raise ConnectionError("quota exceeded")
        return {"script": content.decode(), "waiting": ["running", "notStarted"]}

    def poll(self, handle):
        if handle["waiting"]:
            return handle["waiting"].pop(), None
        lines = [{"text": "A", "confidence": 0.7, "words": []}, None, {"text": ""}]
        pages = [{"lines": lines}, None, {"lines": None}]
        return {
            "succeed": ("succeeded", pages),
            "no pages": ("succeeded", None),
            "fail": ("failed", pages),
            "no status": (None, None),
            "hang": ("running", None),
            "garble": ("succeeded", [{"lines": 5}]),
        }[handle["script"]]


class TimedBackend:
    """Fake OCR backend that returns each request's start and end times as the recognized text."""

    def submit(self, content):
        return time.time()

    def poll(self, start_time):
        time.sleep(0.1)
        return "succeeded", [{"lines": [{"text": f"{start_time} {time.time()}"}]}]


def create_files_df(spark, names):
    return spark.createDataFrame(
        [(n, n.encode()) for n in names], "path string, content binary"
    )


def test_glyph_backend_recognizes_text_in_noisy_png(office_dir):
    glyphs = {
        row["symbol"]: row["ink"] for row in read_table_rows(office_dir, "ocr_glyphs")
    }
    text = "".join(glyphs).strip()
    cells = [
        (glyphs[symbol] >> np.arange(60) & 1).reshape(10, 6) for symbol in f" {text} "
    ]
    bitmap = np.vstack([np.zeros((10, 6 * len(cells)), int), np.hstack(cells)])
    bitmap[13, ::18] ^= 1
    scanlines = np.pad(np.packbits(1 - bitmap, axis=1), ((0, 0), (1, 0)))
    chunks = {
        b"IHDR": struct.pack(">IIB4x", *bitmap.shape[::-1], 1),
        b"IDAT": zlib.compress(scanlines),
    }
    png = b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in (chunks | {b"IEND": b""}).items()
    )
    [page] = GlyphBackend(glyphs).submit(png)
    [line] = page["lines"]
    assert line["text"] == text and 0 < line["confidence"] < 1
    with pytest.raises(struct.error):
        GlyphBackend(glyphs).submit(png[:-20])


def test_archive_ocr_recognizes_known_vendor_names_in_every_format(spark, office_dir):
    vendor_names = {
        (row["name"] or "").lower()
        for row in read_table_rows(office_dir, "vendor_master")
    }
    ocr_results = records(read_scan_archive(spark, office_dir))
    for file_format in ("png", "tiff", "pdf"):
        scans = [row for row in ocr_results if row["file_format"] == file_format]
        senders = [
            row["text"].partition("\n")[0].lower()
            for row in scans
            if "IBAN" in row["text"]
        ]
        assert sum(row["status"] == "succeeded" for row in scans) > 0.8 * len(scans)
        assert (
            sum(sender in vendor_names for sender in senders) > 0.6 * len(senders) > 5
        )
