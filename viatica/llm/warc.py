"""Write and read web page archives as dictionary-compressed WARC files.

Each task streams its pages to its own files and returns one row per record. Spark commits those
rows as the archive index, so the index only references files from successful tasks and partial
files left by a lost executor are never read.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from viatica import filesystem
from viatica.llm.frames import bounded_sample, corpus_job, lookup_join
from viatica.llm.warc_format import dictionary_frame, format_record, read_records
from viatica.operators.joins import skew_join
from viatica.scratch import materialize
from viatica.session import register_pickle_by_value

register_pickle_by_value(__name__)

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 112_640
_SAMPLE_PAYLOAD_BYTES = 16_384
_BATCH_BYTES = 4 * 2**20


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured: datetime | None = None,
    min_revisit_bytes: int = 1000,
    dictionary_records: int = 1000,
    file_bytes: int = 256 * 2**20,
    level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a directory with no existing archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page ID is stored as
    the response and the rest as revisits. The compression dictionary is trained on at most
    ``dictionary_records`` records, with payloads truncated to 16 KiB. Each task rolls over to a new file
    after ``file_bytes``. The directory must be accessible to both Spark and Arrow.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Null IDs sort lowest, and rows
    tied for the highest ID are all responses. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    spark = pages.sparkSession
    archive_dir = filesystem.to_absolute_uri(spark, archive_dir)
    warc_date = (
        (captured or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(make_valid_utf8(url), 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    captures = captures.withColumn(
        "id",
        F.md5(F.concat_ws(" ", "page_id", F.hex("digest"), F.lit(warc_date), "url")),
    )

    with corpus_job(spark):
        sample = bounded_sample(
            captures, "page_id", captures.count(), dictionary_records
        )
        dictionary = _train_dictionary(sample, warc_date)
        by_digest = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "digest"
        )
        originals = by_digest.agg(
            F.max(F.struct("page_id", "id", "url")).alias("original"),
            F.count("*").alias("n"),
        )
        captures = lookup_join(
            captures, materialize(originals.where("n > 1")), ["digest"], "left"
        ).selectExpr(
            "page_id",
            "url",
            "payload",
            "id",
            "if(page_id <=> original.page_id, NULL, original) AS original",
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            return _batch_rows(
                _write_files(
                    rows, archive_dir, warc_date, dictionary, level, file_bytes
                ),
                INDEX_SCHEMA,
            )

        captures.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{archive_dir}/index.parquet")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all response and revisit records from an archive into a DataFrame with ``RECORD_SCHEMA``.

    Revisits have an empty ``payload``, and their ``original_id`` is the ``record_id`` of the original response.
    Reading fails if a file is corrupt or its record count does not match the index.
    """
    archive_dir = filesystem.to_absolute_uri(spark, archive_dir)
    files = spark.read.parquet(f"{archive_dir}/index.parquet").groupBy("file").count()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _batch_rows(
                _read_file(f"{archive_dir}/{row['file']}", row["count"]), RECORD_SCHEMA
            )

    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response and add the response's page ID as ``refers_to``."""
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.where("record_type = 'revisit'").drop(*columns)
    resolved = skew_join(
        revisits, originals.dropDuplicates(["original_id"]), ["original_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _train_dictionary(sample: DataFrame, warc_date: str) -> bytes:
    sample = sample.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_PAYLOAD_BYTES)
    )
    records = [
        _format_info_record("", warc_date),
        *(
            _format_capture_record(row, warc_date)
            for row in sample.toArrow().to_pylist()
        ),
    ]
    # Dictionary training fails with too few samples, so repeat the records for very small archives.
    records *= 1 + 32 // len(records)
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, records, k=1024, d=8
    ).as_bytes()


def _format_urn(hex_id: str) -> str:
    return f"<{uuid.UUID(hex_id, version=3).urn}>"


def _escape_uri(url: str) -> str:
    """Percent-encode invalid URI characters, such as line breaks that would terminate the header field."""
    return quote(url, safe=string.punctuation)


def _format_info_record(filename: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _format_urn(uuid.uuid3(uuid.NAMESPACE_URL, filename).hex),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: viatica\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_capture_record(capture: dict, warc_date: str) -> bytes:
    payload = capture["payload"]
    original = capture.get("original")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(capture["id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _format_urn(original["id"])
        headers["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        headers["WARC-Refers-To-Date"] = warc_date
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return format_record(headers, http_header if original else http_header + payload)


def _open_location(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _write_files(
    captures: Iterator[dict],
    archive_dir: str,
    warc_date: str,
    dictionary: bytes,
    level: int,
    file_bytes: int,
) -> Iterator[dict]:
    """Write captures to WARC files and yield their index rows. In-progress files have an ``.open`` suffix."""
    fs, path = _open_location(archive_dir)
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    for first_capture in captures:
        filename = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(
            f"{path}/{filename}.open", compression=None, buffer_size=2**20
        ) as file:
            offset = file.write(
                dictionary_frame(dictionary)
                + compressor.compress(_format_info_record(filename, warc_date))
            )
            for capture in chain([first_capture], captures):
                length = file.write(
                    compressor.compress(_format_capture_record(capture, warc_date))
                )
                yield {
                    "page_id": capture["page_id"],
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break
        fs.move(f"{path}/{filename}.open", f"{path}/{filename}")


def _read_file(uri: str, expected_count: int) -> Iterator[dict]:
    fs, path = _open_location(uri)
    record_count = 0
    with fs.open_input_file(path) as file:
        for headers, block in read_records(file):
            if headers["warc-type"] in ("response", "revisit"):
                record_count += 1
                yield {
                    "page_id": (
                        int(headers["warc-page-id"])
                        if "warc-page-id" in headers
                        else None
                    ),
                    "url": headers["warc-target-uri"],
                    "record_type": headers["warc-type"],
                    "record_id": headers["warc-record-id"],
                    "original_id": headers.get("warc-refers-to"),
                    "payload": block.partition(b"\r\n\r\n")[2],
                }
    if record_count != expected_count:
        raise ValueError(
            f"{uri} holds {record_count} records, but its index lists {expected_count}."
        )


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of about ``_BATCH_BYTES``, estimating each row as its payload plus 1 KiB."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 1024 + len(row.get("payload", b""))
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
