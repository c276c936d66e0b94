"""Web archives: round trips of made-up pages, and packages that other programs could have written."""

import gzip
import hashlib
import io
import json
import zipfile

import pytest

from cadenza.llm import web_archives
from cadenza.llm.web_archives import read_packages, write_packages

SCHEMA = "page_id bigint, url string, html string, path string, digest int"


def page(text):
    return f"<p>{text}</p>" * 200


ROWS = [(1, "https://a.example/1", page("one"), "x", 1), (2, "https://a.example/2?q=1", page("one"), "x", 1),
        (3, None, page("one"), None, None), (4, "no address\r\nX: y", "short", None, None), (5, "http://[bad", "short", None, None),
        (6, "https://b.example/", None, None, None), (7, "https://b.example/é", "", None, None),
        (8, "https://b.example/8", page("漢字 é") * 40, None, None), (9, "https://b.example/9", "x" * 1000, None, None),
        (10, "https://b.example/10", "x" * 1000, None, None), (11, "u", "x" * 999, None, None), (12, "u", "x" * 999, None, None),
        (None, "u", page("one"), None, None)]


def check(found, rows):
    found = sorted(found.collect(), key=lambda r: r.record_id)
    assert len(found) == len(rows)
    payloads = {r[0]: (r[2] or "").encode() for r in rows}
    for r in found:
        number = int(r.record_id.rpartition(":")[2] or 0) or None
        same = [i for i, x in payloads.items() if x == payloads[number] and len(x) >= 1000 and i]
        holder = max(same, default=number)
        assert r.payload_digest == hashlib.sha1(payloads[number]).hexdigest() and r.intact
        assert r.payload_bytes == len(payloads[number])
        assert r.record_type == ("response" if holder == number else "revisit")
        assert r.refers_to == (None if holder == number else f"urn:page:{holder}")
        assert r.payload == (payloads[number] if holder == number else None)


def test_round_trip(spark, tmp_path):
    packages = write_packages(spark.createDataFrame(ROWS, SCHEMA).repartition(3), str(tmp_path))
    assert sum(r.records for r in packages.collect()) == len(ROWS)
    check(read_packages(packages), ROWS)
    for r in packages.collect():  # other programs can read them, too
        with zipfile.ZipFile(r.path) as package:
            assert package.testzip() is None and {i.compress_type for i in package.infolist()} == {zipfile.ZIP_STORED}


def test_repeated_rows_and_empty_table(spark, tmp_path):
    packages = write_packages(spark.createDataFrame(ROWS[:1] * 3, SCHEMA), f"file://{tmp_path}/new/folder")
    assert [(r.record_type, r.payload_bytes) for r in read_packages(packages).collect()] == [("response", len(ROWS[0][2]))] * 3
    none = write_packages(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert none.collect() == read_packages(none).collect() == []


def test_small_ranges_give_the_same_records(tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "RANGE_BYTES", 1)
    rows = [(i, f"https://a.example/{i}", page(i).encode(), hashlib.sha1(page(i).encode()).hexdigest(), None) for i in range(50)]
    path = str(tmp_path / "a.wacz")
    web_archives.write_package(path, rows, "2024-01-01T00:00:00Z")
    found = list(web_archives.ranges(path))
    assert len(found) == 50
    with open(path, "rb") as raw:
        for part, row in zip(found, rows):
            raw.seek(part["start"])
            (fields, block), = web_archives.records(io.BufferedReader(io.BytesIO(raw.read(part["length"]))))
            assert block.endswith(row[2]) and fields["warc-target-uri"] == row[1]


def foreign(path, archive, index=None, comment=b"", method=zipfile.ZIP_STORED, many=0):
    with zipfile.ZipFile(path, "w") as package:
        package.comment = comment
        for i in range(many):
            package.writestr(f"pages/{i}", "")
        package.writestr("archive/other.warc.gz" if archive[:2] == b"\x1f\x8b" else "archive/other.warc", archive, method)
        if index:
            package.writestr("indexes/index.cdxj", index)


def test_packages_of_other_programs(spark, tmp_path):
    one = (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
           b"WARC/1.0\r\nWarc-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/http\r\n"
           b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n")
    foreign(tmp_path / "plain", one, comment=b"PK\5\6 is no end here" * 3)
    foreign(tmp_path / "zip64", gzip.compress(one[:61]) + gzip.compress(one[61:]), many=70_000, index="com 1 " + json.dumps(
        {"filename": "other.warc.gz", "offset": str(len(gzip.compress(one[:61]))), "length": "1"}))
    paths = [(str(tmp_path / x),) for x in ("plain", "zip64", "plain")] + [(None,)]
    found = read_packages(spark.createDataFrame(paths, "path string")).collect()
    assert sorted((r.record_type, bytes(r.payload), r.intact) for r in found) == [
        ("response", b"hello", False)] * 2 + [("warcinfo", b"hi", True)] * 2


@pytest.mark.parametrize("damage", ["no zip", "cut", "deflated"])
def test_damaged_packages_raise(tmp_path, damage):
    path = tmp_path / "bad"
    if damage == "no zip":
        path.write_bytes(b"nothing" * 100)
    else:
        foreign(path, b"WARC/1.0\r\nContent-Length: 200\r\n\r\nhi\r\n\r\n", method=8 if damage == "deflated" else 0)
    with pytest.raises(ValueError):
        for part in web_archives.ranges(str(path)):
            list(web_archives.records(io.BufferedReader(io.BytesIO(path.read_bytes()[part["start"]:][:part["length"]]))))
