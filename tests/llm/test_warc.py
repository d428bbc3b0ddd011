"""Archives: every page comes back, and any Zstandard decoder reads the files."""

from __future__ import annotations

import glob
import hashlib

import zstandard

from eventide.llm import queries, warc
from tests.llm.conftest import page_rows


def test_records_of_the_corpus(spark, corpus):
    found = queries.archived_pages(spark, corpus).collect()
    assert len(found) == len(page_rows())
    payloads = {page: (html or "").encode() for page, _, html in page_rows()}
    kept = {p: max(k for k, v in payloads.items() if v == p) for p in payloads.values() if len(p) >= 1000}
    responses = [row for row in found if row.record_type == "response"]
    for row in found:
        payload = payloads[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if len(payload) < 1000:
            assert (row.record_type, row.refers_to) == ("response", None)
        elif row.page_id != kept[payload]:
            assert (row.record_type, row.refers_to) == ("revisit", kept[payload])
    assert sorted(r.page_id for r in responses if r.payload_bytes >= 1000) == sorted(kept.values())


def test_archives_are_plain_zstandard(spark, corpus, tmp_path):
    warc.write_archives(spark.read.parquet(f"{corpus}/pages.parquet"), f"{tmp_path}/archives")
    payloads = {}
    for path in glob.glob(f"{tmp_path}/archives/part-*"):
        with open(path, "rb") as archive:
            data = archive.read()
        start, end, skipped = next(warc.split_frames(data))
        assert skipped
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[start + 8 : end]))
        whole = reader.stream_reader(data, read_across_frames=True).read()
        records = list(warc.read_records(data))
        assert whole.count(b"WARC/1.1\r\n") == len(records)
        payloads |= {(r[0], r[1]): r[-1] for r in records if r[-1] is not None}
    assert payloads[9, "http://b.example/x%0D%0Ay%20z"] == "é".encode()
    assert payloads[4, "http://a.example/4"] == b""


def test_empty_tables(spark, empty_corpus):
    assert queries.archived_pages(spark, empty_corpus).count() == 0
