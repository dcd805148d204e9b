import base64
import gzip
import io
import os
import struct
import zipfile

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from surveyspark.llm import byte_pairs
from surveyspark.llm.language import identify_languages, language_samples
from surveyspark.llm.mixing import mix_sources, mixing_plan, source_targets
from surveyspark.llm.web_archives import digest, open_store, read_archives, write_archives, zip_members


def test_languages_of_held_out_documents(documents, odd_texts, no_texts):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    samples = language_samples(documents.where(~held_out))
    found = identify_languages(documents.where(held_out), samples).join(documents.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert n > 200 and right > 0.97
    odd = {r["doc_id"]: r for r in identify_languages(odd_texts, samples).collect()}
    assert [odd[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and odd[6]["lang_pred"] == "en"
    assert all(0 <= r["score"] <= 1 for r in odd.values()) and len(odd) == 9
    assert identify_languages(no_texts, samples).count() == 0
    assert language_samples(no_texts) == ()
    assert {r["lang_pred"] for r in identify_languages(odd_texts, ()).collect()} == {"und"}


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("chunk,overlap", [(32_768, 512), (50, 12)])
def test_chunked_encoding_equals_encoding_in_one_go(documents, odd_texts, no_texts, ranks, chunk, overlap):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    odd = odd_texts.selectExpr("-doc_id as doc_id", "text")
    spaces = odd.limit(1).selectExpr("-100L as doc_id", "concat(repeat(' ', 300), \"don't we'll\", repeat('\\n ', 90), '123') as text")
    docs = documents.where("doc_id % 5 = 0").select("doc_id", "text").unionAll(odd).unionAll(spaces)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    encoded = byte_pairs.encode(docs, ranks, chunk_chars=chunk, overlap_chars=overlap)
    rows = byte_pairs.decode(encoded, ranks).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert np.frombuffer(row["tokens"], "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert byte_pairs.encode(no_texts, ranks).count() == 0


@pytest.mark.parametrize("file", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_blank_lines_at_every_cut(spark, file):
    """Made-up paragraphs; a cut falls on each of their characters in some text."""
    given = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file))
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, given.splitlines())}
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    texts = {i: "x" * i + " One two.\n\n  It's three\n\n\nfour.\t\n" * 9 for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for row in byte_pairs.encode(docs, given, chunk_chars=60, overlap_chars=20).collect():
        assert np.frombuffer(row["tokens"], "<u4").tolist() == whole.encode_ordinary(texts[row["doc_id"]])


def test_targets_share_the_excess_by_weight(spark):
    sizes = [("a", 10), ("b", 100), ("c", 1000), (None, 50), ("d", 0)]
    found = source_targets(spark.createDataFrame(sizes, "source string, size bigint"), (3, 1, 2), 1.5, 2.0)
    # 1740 words for weights a 3, b 1, c 2, d 3, null 1: a, b and null stop at twice their size, d at 0
    assert {r["source"]: r["target"] for r in found.collect()} == {"a": 20, "b": 200, "c": 1420, "d": 0, None: 100}


def test_mix_comes_near_its_targets_and_repeats(spark, odd_texts, no_texts):
    rows = [(i, "w " * (1 + i % 50), f"s{i % 5}") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = mixing_plan(docs)
    taken = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] / r["target"] - 1) < 0.05 for r in taken.collect())
    copies = {r["doc_id"]: r["copies"] for r in plan.collect()}
    assert copies == {r["doc_id"]: r["copies"] for r in mixing_plan(docs.repartition(7)).collect()}
    assert max(copies.values()) <= 2
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(copies.values())
    few = spark.createDataFrame([(i, "w " * (500 + 37 * (i % 29)), f"s{i % 7}") for i in range(70)], docs.schema)
    ends = mixing_plan(few).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("size").alias("longest"))
    assert all(abs(r["taken"] - r["target"]) <= r["longest"] / 2 + 1 for r in ends.collect())
    odd = {r["doc_id"]: r for r in mixing_plan(odd_texts).collect()}
    assert len(odd) == 9 and odd[1]["size"] == odd[3]["size"] == 0 and odd[4]["size"] == 2
    assert mixing_plan(no_texts).count() == 0


def test_pages_survive_archiving(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    made = [(10_001, None, None), (10_000, "http://x/\r\n a b", ""), (10_003, "u", "é\U0001f600"), (10_002, "u", "é\U0001f600")]
    pages = pages.select("page_id", "url", "html").unionAll(spark.createDataFrame(made, "a bigint, b string, c string"))
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    first = {}
    for key in sorted(payloads):
        first.setdefault(payloads[key], key)
    rows = {int(r["record_id"].removeprefix("urn:page:")): r for r in read_archives(write_archives(pages)).collect()}
    assert rows.keys() == payloads.keys()
    for key, payload in payloads.items():
        row, revisit = rows[key], first[payload] != key
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), digest(payload))
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == (f"urn:page:{first[payload]}" if revisit else None)
        assert row["payload"] == (None if revisit else payload)
    assert read_archives(write_archives(pages.limit(0))).count() == 0
    assert read_archives(write_archives(pages, least_bytes=1)).where("payload_bytes = 0 and record_type = 'revisit'").count() == 0


def test_zip_directories_with_wide_fields(monkeypatch):
    """The limits of narrow ZIP fields are lowered, so that a small file needs the wide ones."""
    for limit in ("ZIP64_LIMIT", "ZIP_FILECOUNT_LIMIT"):
        monkeypatch.setattr(zipfile, limit, 3)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as made:
        for i in range(6):
            made.writestr(f"m{i}", b"content %d" % i)
        made.comment = b"a note"
    content = buffer.getvalue()
    assert b"PK\6\6" in content
    found = zip_members(io.BytesIO(content), len(content))
    assert [content[m.offset : m.offset + m.size] for m in found] == [b"content %d" % i for i in range(6)]
    with pytest.raises(ValueError):
        zip_members(io.BytesIO(b"no archive"), 10)
    with pytest.raises((ValueError, struct.error)):
        zip_members(io.BytesIO(content[:-200]), len(content) - 200)


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records in two files, one of them without an index, and records that are no pages."""

    def record(kind, name, body, http=b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n"):
        block = http + body
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nContent-Type: application/http; msgtype=response\r\n"
        return gzip.compress(head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")

    first = [record("warcinfo", "i", b"", b"software: x"), record("response", "a", b"one" * 50_000), record("response", "b", b"")]
    lines, at = [], 0
    for made in first:
        lines.append('com,example)/ 20200101000000 {"offset": "%d", "length": "%d", "filename": "x.warc.gz"}\n' % (at, len(made)))
        at += len(made)
    path = tmp_path / "other.wacz"
    with zipfile.ZipFile(path, "w") as made:
        made.writestr("datapackage.json", "{}")
        made.writestr("archive/x.warc.gz", b"".join(first))
        made.writestr("archive/y.warc.gz", record("response", "c", b"three") + record("revisit", "d", b""))
        made.writestr("indexes/index.cdx.gz", gzip.compress("".join(lines).encode()))
    found = {r["record_id"]: r for r in read_archives(spark.createDataFrame([(f"file://{path}",)], "path string")).collect()}
    payloads = {k.removeprefix("urn:uuid:"): r["payload"] for k, r in found.items()}
    assert payloads == {"a": b"one" * 50_000, "b": b"", "c": b"three", "d": None}


def test_paths_of_object_stores():
    assert str(open_store("s3a://bucket/folder/file?region=us-east-1")[1]) == "bucket/folder/file"
