"""Archives of pages: round trip, foreign files and damage."""

from __future__ import annotations

import glob
import hashlib

import pytest
import zstandard

from commentlab.llm import warc_zstd
from commentlab.llm.warc_zstd import archive_round_trip, mark_revisits, parse_record, read_archives, write_archives


def save_pages(spark, path, html):
    rows = [(i, f"https://example.com/{i}", h, "x") for i, h in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string, digest string").write.parquet(path)


# Pages made up for this test, with blanks, copies, line ends and bytes like those of a frame.
HTML = [None, "", "short", "short", "é" * 50, "é" * 50, "é" * 49 + "a", "P*M\x18\x00\x00\x00\x00" * 30, "a\r\n\r\nb" * 40, "x" * 300_000]
HTML += [f"<html><title>{i}</title><p>{'word ' * i}</p></html>" for i in range(300)] + ["é" * 50]


@pytest.mark.parametrize("size", [32 << 20, 40_000])
def test_pages_come_back_from_the_archives(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(warc_zstd, "ARCHIVE_BYTES", size)
    save_pages(spark, str(tmp_path / "pages.parquet"), HTML)
    rows = {r.page_id: r for r in archive_round_trip(spark, str(tmp_path)).collect()}
    assert len(rows) == len(HTML)
    first = {}
    for i, h in enumerate(HTML):
        data = (h or "").encode()
        origin = first.setdefault(data, i) if len(data) >= 100 else i
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if origin == i else ("revisit", origin))
        assert rows[i].error is None


def test_pages_without_an_id_keep_their_payload(spark, tmp_path):
    rows = [(None, None, "a" * 200), (None, None, "a" * 200), (3, None, "a" * 200), (4, None, "a" * 200)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = archive_round_trip(spark, str(tmp_path)).collect()
    assert all(r.payload_bytes == 200 and r.error is None for r in found)
    kinds = sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in found), key=str)
    assert kinds == [(0, "response", None), (0, "response", None), (3, "response", None), (4, "revisit", 3)]


def test_archives_are_plain_zstandard_and_damage_is_reported(spark, tmp_path):
    save_pages(spark, str(tmp_path / "pages.parquet"), HTML[:7])
    path = str(tmp_path / "archives")
    write_archives(mark_revisits(spark.read.parquet(str(tmp_path / "pages.parquet"))), path)
    (file,) = glob.glob(path + "/part-*")
    data = open(file, "rb").read()
    text = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 7
    # Cut the last record short and overwrite a byte of the first one's content.
    damaged = bytearray(data[:-12])
    damaged[40] ^= 0xFF
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "a.warc.zst").write_bytes(damaged)
    rows = read_archives(spark, str(tmp_path / "bad")).collect()
    assert sum(r.error is None for r in rows) == 5 and sum(r.error is not None for r in rows) >= 2


@pytest.mark.parametrize(
    "record, problem",
    [
        (b"HTTP/1.1 200 OK\r\n\r\n", "no WARC header"),
        (b"WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n", "missing"),
        (b"WARC/1.0\r\nWARC-Type: a\r\nWARC-Record-ID: <b>\r\nWARC-Date: c\r\nContent-Length: 3\r\n\r\nab\r\n\r\n", "length"),
    ],
)
def test_broken_records(record, problem):
    with pytest.raises(ValueError, match=problem):
        parse_record(record)


def test_empty_table(spark, tmp_path):
    save_pages(spark, str(tmp_path / "pages.parquet"), [])
    assert archive_round_trip(spark, str(tmp_path)).collect() == []
