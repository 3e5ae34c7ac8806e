import base64
import hashlib
import random
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import assert_same_rows
from viatica.llm import frames
from viatica.llm.queries import archived_pages, read_table
from viatica.llm.warc import read_archive, resolve_revisits, write_archive


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_round_trip_with_revisits(
    spark, tmp_path, many_partitions, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    large_html = "é" * 500
    small_html = "x" * 999
    archive_dir = f"{tmp_path}/an archive é"
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
    )
    payloads = [
        *EDGE_CASE_TEXTS,
        fake_boundary,
        small_html,
        small_html,
        generate_text(random.Random(0), 700_000),
    ]
    responses = [
        *enumerate(payloads),
        (None, "unnamed"),
        (90, large_html),
        (90, large_html),
    ]
    revisits = [(page_id, large_html) for page_id in [*range(50, 80), 50, None]]
    urls = [None, f"http://example.org/é {fake_boundary}", "http://example.org/a?b=c#d"]
    rows = [
        (page_id, urls[i % 3], html)
        for i, (page_id, html) in enumerate(responses + revisits)
    ]
    write_archive(pages(spark, rows), archive_dir, file_bytes=5000)

    records_df = read_archive(spark, archive_dir)
    expected = [
        (page_id, (html or "").encode(), "response", None)
        for page_id, html in responses
    ]
    expected += [
        (page_id, large_html.encode(), "revisit", 90) for page_id, _ in revisits
    ]
    resolved_df = resolve_revisits(records_df, "payload")
    assert_same_rows(
        resolved_df.select("page_id", "payload", "record_type", "refers_to"), expected
    )
    assert records_df.filter(
        "record_type = 'revisit' AND length(payload) > 0"
    ).isEmpty()
    assert {"about:blank", urls[2]} < {
        row.url for row in records_df.select("url").collect()
    }


def test_each_record_is_one_zstd_frame_using_file_dictionary(
    spark, sample_tables, tmp_path
):
    pages_df = read_table(spark, sample_tables, "pages")
    write_archive(
        pages_df, str(tmp_path), captured=datetime(2024, 5, 6, tzinfo=timezone.utc)
    )
    payloads = {row.page_id: row.html.encode() for row in pages_df.collect()}
    size_with_dict = 0
    size_without_dict = 0
    for page_id, file, offset, length in spark.read.parquet(
        f"{tmp_path}/index.parquet"
    ).collect():
        content = (tmp_path / file).read_bytes()
        payload = payloads.pop(page_id)
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        frame = content[offset : offset + length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T00:00:00Z" in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(payload + b"\r\n\r\n")
        assert (
            b"WARC-Payload-Digest: sha1:"
            + base64.b32encode(hashlib.sha1(payload).digest())
            in header
        )
        size_with_dict = size_with_dict + length
        size_without_dict = size_without_dict + len(zstandard.compress(record))
    assert not payloads
    assert size_with_dict < 0.75 * size_without_dict


def test_ignores_orphan_files_detects_truncation_and_rejects_overwrite(spark, tmp_path):
    pages_df = pages(
        spark,
        [(page_id, "http://example.org/", f"page {page_id}") for page_id in range(5)],
    ).coalesce(1)
    write_archive(pages_df, str(tmp_path))
    with pytest.raises(AnalysisException):
        write_archive(pages_df, str(tmp_path))
    (warc_file,) = tmp_path.glob("*.warc.zst")
    # Simulate an orphan file left by a task whose executor was lost just before reporting its result.
    (tmp_path / "lost.warc.zst").write_bytes(warc_file.read_bytes())
    assert read_archive(spark, str(tmp_path)).count() == 5
    warc_file.write_bytes(warc_file.read_bytes()[:-20])
    with pytest.raises(PythonException, match="its index lists 5"):
        read_archive(spark, str(tmp_path)).count()


def test_handles_empty_input(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_round_trip_on_sample_data(spark, sample_tables):
    payloads = {
        row.page_id: row.html.encode()
        for row in read_table(spark, sample_tables, "pages").collect()
    }
    assert len(set(payloads.values())) == len(payloads)
    expected = [
        (key, len(data), hashlib.sha1(data).hexdigest(), "response", None)
        for key, data in payloads.items()
    ]
    assert_same_rows(archived_pages(spark, sample_tables), expected)
