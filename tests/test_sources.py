"""Sources and sinks, checked by round trips through files the test writes."""

import json
import os
import tempfile


from skein.plans.faq import faq_documents, publish_documents
from skein.plans import storage
from skein.sources import corpus, trees


def _tmp():
    return tempfile.mkdtemp(prefix="skein-src-")


def test_file_corpus_and_inventory(spark):
    d = _tmp()
    os.makedirs(os.path.join(d, "sub"))
    os.makedirs(os.path.join(d, "_drafts", "100%"))
    contents = {"a.txt": b"first\nfile", "sub/B.TXT": b"second", "c.md": b"skip", "sub/.hidden": b"",
                "_drafts/100%/\u4e2d \u6587.txt": b"\xef\xbb\xbfbad \xe4\xb8 byte\r\n"}
    for name, content in contents.items():
        with open(os.path.join(d, name), "wb") as f:
            f.write(content)
    docs = storage.text_file_corpus(spark, d)
    assert sorted((r.title, r.content) for r in docs.collect()) == [
        ("B.TXT", "second"), ("a.txt", "first\nfile"), ("\u4e2d \u6587.txt", "\ufeffbad \ufffd byte\r\n")]
    inv = storage.file_inventory(spark, d)
    assert {r.path: r.size for r in inv.collect()} == {name: len(content) for name, content in contents.items()}
    usage = {r.folder: (r.files, r.bytes, r.largest_file) for r in storage.storage_usage_report(spark, d).collect()}
    assert usage["sub"] == (2, 6, "sub/B.TXT")
    assert usage[""][:2] == (5, sum(map(len, contents.values())))
    assert set(usage) == {"", "sub", "_drafts", "_drafts/100%"}
    assert trees.list_files(spark, os.path.join(d, "sub")).count() == 2


def test_visit_files(spark):
    d = _tmp()
    os.makedirs(os.path.join(d, "visits", "day"))
    # made-up visit lines for the test: good, impossible day, no URL, three fields, padded time
    lines = ["20260301120000\thttp://a/", "20260230120000\thttp://a/", "20260301120000\t", "20260301120000\ta\tb",
             " 20260301120000\ta", "20260301120000", ""]
    with open(os.path.join(d, "visits", "day", "x.log"), "wb") as f:
        f.write("\r\n".join(lines).encode() + b"\r20260301120001\tb\n")
    with open(os.path.join(d, "other.log"), "w") as f:
        f.write("20260301120000\thttp://a/")
    got = storage.visit_files_import(spark, d).collect()
    assert sorted(r.line for r in got) == sorted([*lines[:-1], "20260301120001\tb"])
    assert sorted((r.ts.isoformat(), r.url) for r in got if r.ok) == [("2026-03-01T12:00:00", "http://a/"), ("2026-03-01T12:00:01", "b")]
    assert all(r.ts is None and r.url is None for r in got if not r.ok)


def test_paragraph_corpus(spark):
    d = _tmp()
    # made-up corpus for the test: 23-character prefixes, a short line, no blank line at the end
    with open(os.path.join(d, "corpus.txt"), "w", encoding="utf-8") as f:
        f.write("0000000000000000000001 Hello\n0000000000000000000002 world\n\nshort\n0000000000000000000003 Last doc")
    got = sorted(r.text for r in corpus.read_paragraph_docs(spark, d).collect())
    assert got == ["Helloworld", "Last doc"]


def test_documents_publish_versions(spark):
    rows = spark.createDataFrame(
        [(1, "q", None, "p", "c", "1", "t", "m", "a,b", None)],
        "id long, ask string, answer string, pure_text_answer string, classify_name string, state string, "
        "ask_type string, match_mode string, valid_term string, update_time timestamp",
    )
    docs = faq_documents(rows)
    d = _tmp()
    first = publish_documents(docs, os.path.join(d, "v1"))
    second = publish_documents(docs, os.path.join(d, "v2"))
    assert first.count() == 1 and second.count() == 1
    src = json.loads(second.first().source)
    assert src == {"id": 1, "ask": "q", "pureTextAnswer": "p", "classifyName": "c", "state": "1",
                   "askType": "t", "matchMode": "m", "validTerm": "a,b"}
    assert os.path.exists(os.path.join(d, "v1"))
