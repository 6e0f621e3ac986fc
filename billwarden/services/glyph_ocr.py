"""A template-matching OCR backend for scans printed in one known font on a fixed grid of cells.

Supports the 1-bit, deflate-compressed images that office scanners produce: PNG, TIFF with one strip
per page, and PDF with one image per page. Each cell is matched to the nearest glyph by Hamming
distance.
"""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from billwarden.services.ocr import SUCCEEDED, Answer
from billwarden.services.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CELL_WIDTH, CELL_HEIGHT = 6, 10

# TIFF tags: ImageWidth, ImageLength, StripOffsets and StripByteCounts.
_TIFF_TAGS = (256, 257, 273, 279)
_PDF_IMAGE = re.compile(rb"<<([^<>]*/Subtype\s*/Image[^<>]*)>>\s*stream\r?\n")


@dataclass(frozen=True)
class GlyphBackend:
    """OCR backend. ``glyphs`` maps symbols to bitmasks, with bit ``6 * y + x`` set where black."""

    glyphs: Mapping[str, int]

    def submit(self, content: bytes) -> list[dict]:
        """Run OCR on all pages. Raises if the file is truncated or its format is unsupported."""
        return [{"lines": self._lines(page)} for page in _decode_pages(content)]

    def poll(self, handle: list[dict]) -> Answer:
        """Return the pages immediately, since ``submit`` is synchronous."""
        return SUCCEEDED, handle

    def _lines(self, bitmap: np.ndarray) -> list[dict]:
        """Recognize text lines, each with its lowest cell confidence (0 if two glyphs tie)."""
        num_rows = bitmap.shape[0] // CELL_HEIGHT
        num_cols = bitmap.shape[1] // CELL_WIDTH
        grid = bitmap[: num_rows * CELL_HEIGHT, : num_cols * CELL_WIDTH]
        cells = grid.reshape(num_rows, CELL_HEIGHT, num_cols, CELL_WIDTH).swapaxes(1, 2)
        bit_weights = 1 << np.arange(CELL_WIDTH * CELL_HEIGHT)
        cell_masks = cells.reshape(num_rows, num_cols, len(bit_weights)) @ bit_weights
        distances = np.bitwise_count(
            cell_masks[..., None] ^ np.array(list(self.glyphs.values()))
        )
        symbols = np.array(list(self.glyphs))[distances.argmin(axis=2)]
        best, second_best = np.moveaxis(np.partition(distances, 1)[..., :2], 2, 0)
        margins = 1 - best / np.maximum(second_best, 1)
        lines = zip(("".join(line).strip() for line in symbols), margins, strict=True)
        return [
            {"text": text, "confidence": margin.min()} for text, margin in lines if text
        ]


def _decode_pages(content: bytes) -> Iterator[np.ndarray]:
    for signature, decode in (
        (b"\x89PNG", _decode_png),
        (b"II*\x00", _decode_tiff),
        (b"%PDF", _decode_pdf),
    ):
        if content.startswith(signature):
            return decode(content)
    raise ValueError("not a PNG, little-endian TIFF or PDF")


def _decode_bitmap(
    compressed: bytes, width: int, height: int, filter_bytes: int = 0
) -> np.ndarray:
    row_bytes = filter_bytes + (width + 7) // 8
    pixels = zlib.decompressobj().decompress(compressed, row_bytes * height + 1)
    scanlines = np.frombuffer(pixels, np.uint8).reshape(height, row_bytes)
    if scanlines[:, :filter_bytes].any():
        raise ValueError("filtered rows are not supported")
    return np.unpackbits(scanlines[:, filter_bytes:], axis=1, count=width) == 0


def _decode_png(content: bytes) -> Iterator[np.ndarray]:
    offset = 8
    compressed = bytearray()
    chunk_type = None
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        compressed += (
            content[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    yield _decode_bitmap(
        compressed, *struct.unpack_from(">II", content, 16), filter_bytes=1
    )


def _decode_tiff(content: bytes) -> Iterator[np.ndarray]:
    next_ifd_pointer, visited = 4, {0}
    while (
        ifd_offset := struct.unpack_from("<I", content, next_ifd_pointer)[0]
    ) not in visited:
        visited.add(ifd_offset)
        next_ifd_pointer = (
            ifd_offset + 2 + 12 * struct.unpack_from("<H", content, ifd_offset)[0]
        )
        tags = dict(
            struct.iter_unpack("<H6xI", content[ifd_offset + 2 : next_ifd_pointer])
        )
        width, height, start, length = (tags[tag] for tag in _TIFF_TAGS)
        yield _decode_bitmap(content[start : start + length], width, height)


def _decode_pdf(content: bytes) -> Iterator[np.ndarray]:
    if not content.rstrip().endswith(b"%%EOF"):
        raise EOFError("the PDF is cut short")
    for image in _PDF_IMAGE.finditer(content):
        entries = {
            key: int(value) for key, value in re.findall(rb"/(\w+)\s+(\d+)", image[1])
        }
        compressed = content[image.end() : image.end() + entries[b"Length"]]
        yield _decode_bitmap(compressed, entries[b"Width"], entries[b"Height"])
