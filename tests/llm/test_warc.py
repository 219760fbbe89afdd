import base64
import hashlib

import pytest

from skein.llm import warc
from skein.llm.storage import fresh_folder


def sha(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 100])
def test_round_trip(spark, least):
    """Made-up pages: nulls, repeats, and payloads that look like records."""
    same = "<p>sämé</p>" * 30
    pages = [(7, "http://a/ b\r\n", same), (3, "http://b/", same), (3, "http://b/", same), (9, None, None), (8, "u", ""), (10, "u", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (11, "u", "é" * 300_000)]
    folder = fresh_folder(spark, "archives")
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    warc.write_captures(frame, folder, min_revisit_bytes=least)
    rows = warc.assemble_captures(warc.read_records(spark, folder)).collect()
    assert len(rows) == len(pages)
    found = []
    for row in rows:
        key = int(row.metadata.fields.split(": ")[1])
        assert row.request.concurrent_to == row.metadata.concurrent_to == row.response.record_id
        found.append((key, row.response.payload_digest, row.response.payload_bytes))
        if row.response.record_type == "response":
            assert row.response.digest_ok and sha(bytes(row.response.payload).decode()) == row.response.payload_digest
    assert sorted(found) == sorted((k, sha(h), len((h or "").encode())) for k, _, h in pages)
    owner = {r.response.record_id: int(r.metadata.fields.split(": ")[1]) for r in rows}
    revisits = sorted((owner[r.response.record_id], owner[r.response.refers_to]) for r in rows if r.response.record_type == "revisit")
    assert revisits == ([(3, 3), (7, 3)] if least else [(3, 3), (7, 3), (9, 8)])


def test_empty_table(spark):
    folder = fresh_folder(spark, "archives")
    warc.write_captures(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.assemble_captures(warc.read_records(spark, folder)).count() == 0


def test_records_of_cut_and_foreign_archives(spark, tmp_path):
    """Made-up archives: one breaks off inside a page that quotes records, one is not compressed and ends without line breaks."""
    def record(name, body):
        return b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: %s\r\nContent-Length: %d\r\n\r\nHTTP/1.1 200 OK\r\n\r\n%s" % (name, len(body) + 19, body)

    quoting = b"WARC/ WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\nWARC/"
    whole, cut = b"\r\n\r\n".join([record(b"a", quoting), record(b"b", b"\xff\x00")]), record(b"c", quoting * 3)[:-20]
    (tmp_path / "1.warc").write_bytes(whole + b"\r\n\r\n" + cut)
    (tmp_path / "2.warc").write_bytes(record(b"d", quoting * 2_000 + b"."))
    rows = {r.record_id: bytes(r.payload) for r in warc.read_records(spark, str(tmp_path)).collect()}
    assert rows == {"a": quoting, "b": b"\xff\x00", "d": quoting * 2_000 + b"."}
