import base64
import gzip
import hashlib

import pytest

from lifelog.llm import warc
from lifelog.llm.common import run_folder


def test_round_trip_with_odd_pages(spark):
    rows = [(1, "http://a/", "<p>é🙂</p>\r\n\r\nWARC/1.1\r\n\r\n"), (2, "http://b/ \r\nX: y", "same"), (9, None, "same"), (4, "u", "same"), (5, "u", None), (6, "u", ""),
            (None, "u", "same"), (None, "u", "alone"), (7, "u", "x" * 3_000_000), (8, "u", "again"), (8, "u", "again")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, size int").repartition(3)
    whole, folder = run_folder(spark, "whole"), run_folder(spark, "split")
    warc.write_archives(warc.page_records(pages), whole)
    found = warc.read_pages(spark, folder, warc.normalise_archives(spark, whole, folder)).collect()
    full = {h: (len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()) for _, _, h in rows}
    first = {"same": 9, None: 6, "": 6}
    expected = [(i, *full[h], "revisit" if first.get(h, i) != i else "response", first[h] if first.get(h, i) != i else None) for i, _, h in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_every_record_is_its_own_member(spark):
    record = lambda n: b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n" % (n, n) + b"z" * n
    content = b"\r\n\r\n".join(record(n) for n in (0, 5, 70_000)) + b"\r\n\r\n"
    for data in (gzip.compress(content), b"".join(gzip.compress(record(n) + b"\r\n\r\n") for n in (0, 5, 70_000))):
        assert [r for _, r in warc.split_records(warc.inflate([data]))] == [record(n) for n in (0, 5, 70_000)]
        assert [r for _, r in warc.split_records(warc.inflate(data[i:i + 7] for i in range(0, len(data), 7)))] == [record(n) for n in (0, 5, 70_000)]
    assert list(warc.split_records([])) == []
    with pytest.raises(ValueError):
        list(warc.split_records([content[:-100]]))


def test_no_pages(spark):
    whole, folder = run_folder(spark, "whole"), run_folder(spark, "split")
    warc.write_archives(warc.page_records(spark.createDataFrame([], "page_id long, url string, html string")), whole)
    assert warc.read_pages(spark, folder, warc.normalise_archives(spark, whole, folder)).count() == 0


def test_inflated_pieces_stay_small():
    content = b"z" * (20 * warc.CHUNK) + b"end"
    pieces = list(warc.inflate([gzip.compress(content)]))
    assert b"".join(pieces) == content and max(map(len, pieces)) <= warc.CHUNK


def test_archives_in_a_folder_with_spaces(spark):
    whole, folder = run_folder(spark, "whole 100% é"), run_folder(spark, "split")
    warc.write_archives(warc.page_records(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")), whole)
    assert warc.read_pages(spark, folder, warc.normalise_archives(spark, whole, folder)).count() == 1
