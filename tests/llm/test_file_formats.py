"""Round trips of the token codec, token files and WARC archives; all content is made up for the tests."""

import gzip
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantflow.llm import token_codec, warc
from tenantflow.llm.token_files import read_tokens, write_tokens


@pytest.mark.parametrize("count", [0, 1, 59, 61, 4095, 4096, 4097, 20_000])
@pytest.mark.parametrize("largest", [1, 300, 32_767, 49_408, 2**32])
def test_ids_survive_coding(count, largest):
    ids = np.random.default_rng(count).integers(0, largest, count, dtype=np.uint64).astype(np.uint32)
    coded = token_codec.encode(ids)
    assert (token_codec.decode(coded) == ids).all()
    assert (token_codec.decode(coded, 1, 3) == ids[4096 : 3 * 4096]).all()


def test_token_files_hold_what_the_tokenizer_says(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(3, "It's ÉCOLE, a.b,. ,.;. 12.5 WE'LL | x|y"), (1, None), (1, "tab\tand\x1cmore\n\nΣΑΣ."), (None, "über<|endoftext|>x"), (2, "")]
    write_tokens(spark.createDataFrame(texts, "doc_id long, text string"), str(tmp_path / "t"), file, end_id=1)
    rows = sorted(read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [None, 1, 1, 2, 3]
    tokenizer, start = Tokenizer.from_file(file), 0
    wanted = {(i, tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])) for i, text in texts}
    assert {(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows} == wanted
    for row in rows:
        assert row.start == start
        start += row.n_tokens


def test_archives_keep_pages_and_filter_by_header(spark, tmp_path):
    warc.register(spark)
    html = "<p>ü</p>" * 50
    pages = spark.createDataFrame([(1, "u1", html), (2, "u2", html), (3, None, None), (4, "u4", "x"), (5, "u5", "x")],
                                  "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.with_revisits(pages).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    found = {row.record_id: row for row in read.collect()}
    assert found["<urn:page:1>"].payload.decode() == html and found["<urn:page:2>"].refers_to == "<urn:page:1>"
    assert [found[f"<urn:page:{page}>"].record_type for page in (3, 4, 5)] == ["response"] * 3
    assert [row.record_id for row in read.where("record_type = 'revisit'").collect()] == ["<urn:page:2>"]
    packed = spark.read.format("warc").option("payload", "false").load(path)
    assert packed.count() == 5 and packed.where("payload is not null").count() == 0


def test_archives_without_record_lengths_are_read_through(spark, tmp_path):
    warc.register(spark)
    members = [gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode())
               for kind, body in (("warcinfo", "a" * 70_000), ("response", "b" * 9), ("response", ""))]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    rows = spark.read.format("warc").load(str(tmp_path)).where("record_type = 'response'").collect()
    assert [row.payload.decode() for row in rows] == ["b" * 9, ""]


def test_archives_grow_by_appends_and_keep_odd_addresses(spark, tmp_path):
    warc.register(spark)
    path, odd = str(tmp_path / "archive"), ["a\r\n\r\nWARC-Type: metadata", " b%0A\tü\x85 ", "c\n", "", "d%20e"]
    pages = spark.createDataFrame([(n, url, f"page {n}") for n, url in enumerate(odd)], "page_id long, url string, html string")
    for part in (pages.where("page_id < 3"), pages.where("page_id >= 3")):
        warc.with_revisits(part).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    found = sorted((row.payload.decode(), row.target_uri, row.record_type) for row in read.collect())
    assert found == [(f"page {n}", url, "response") for n, url in enumerate(odd)]
    assert [row.payload for row in read.where(F.col("target_uri") == odd[0]).collect()] == [b"page 0"]


def test_plain_archives_are_read(spark, tmp_path):
    warc.register(spark)
    records = [f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
               for kind, body in (("warcinfo", "a" * 70_000), ("response", "b" * 20_000), ("response", ""))]
    (tmp_path / "other.warc").write_bytes(b"".join(records))
    read = spark.read.format("warc").load(str(tmp_path))
    assert [len(row.payload) for row in read.collect()] == [70_000, 20_000, 0]
    assert read.where("record_type = 'response'").count() == 2
