"""File sources: folder scans and decoded images, on files written here."""

import os
import struct
import zlib

from pagevec.sources.files import read_images, scan_folder


def _png(path, width, height, color_type, pixel):
    """Write a tiny PNG of one repeated pixel (8-bit samples)."""
    row = b"\x00" + bytes(pixel) * width
    raw = row * height

    def chunk(kind, data):
        body = kind + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    with open(path, "wb") as fh:
        fh.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
                 + chunk(b"IEND", b""))


def test_scan_folder_is_case_sensitive_and_flat(spark, scratch):
    for name, data in [("a.pdf", b"one"), ("B.PDF", b"two"), ("c.txt", b"three"), ("d.b.pdf", b"four")]:
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(data)
    os.mkdir(os.path.join(scratch, "sub"))
    with open(os.path.join(scratch, "sub", "e.pdf"), "wb") as fh:
        fh.write(b"five")
    rows = {r.filename: r for r in scan_folder(spark, scratch).collect()}
    assert set(rows) == {"a.pdf", "d.b.pdf"}
    assert bytes(rows["a.pdf"].content) == b"one" and rows["a.pdf"].length == 3
    assert rows["a.pdf"].document_id is None
    both = {r.filename for r in scan_folder(spark, scratch, "*.[pP][dD][fF]").collect()}
    assert both == {"a.pdf", "B.PDF", "d.b.pdf"}
    deep = {r.filename for r in scan_folder(spark, scratch, recursive=True).collect()}
    assert "e.pdf" in deep


def test_images_come_out_rgb(spark, scratch):
    _png(os.path.join(scratch, "rgb.png"), 2, 1, 2, (10, 20, 30))
    _png(os.path.join(scratch, "rgba.png"), 1, 1, 6, (10, 20, 30, 40))
    _png(os.path.join(scratch, "grey.png"), 1, 2, 0, (100,))
    with open(os.path.join(scratch, "broken.png"), "wb") as fh:
        fh.write(b"this is not an image")      # a deliberately broken file, made up for the test
    pages, rejects = read_images(spark, scratch)
    got = {r.filename: (r.width, r.height, bytes(r.data)) for r in pages.collect()}
    assert got == {"rgb.png": (2, 1, bytes([10, 20, 30, 10, 20, 30])),
                   "rgba.png": (1, 1, bytes([10, 20, 30])),
                   "grey.png": (1, 2, bytes([100, 100, 100, 100, 100, 100]))}
    assert [r.filename for r in rejects.collect()] == ["broken.png"]
