"""Serialize and parse WARC 1.1 records following the IIPC "Zstandard Compression for WARC Files" spec.

A file starts with a skippable frame containing the compression dictionary. Each record is a separate
frame, which allows random access by offset with a compression ratio similar to a continuous stream.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

from viatica.session import register_pickle_by_value

register_pickle_by_value(__name__)

DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_DOUBLE_CRLF = b"\r\n\r\n"


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}".encode(),
            _DOUBLE_CRLF,
            block,
            _DOUBLE_CRLF,
        ]
    )


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of a file."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed))
        + compressed
    )


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Stream records one at a time as (headers, content block) pairs, with lowercase header names."""
    magic, frame_size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    dictionary = None
    if magic == DICTIONARY_MAGIC:
        content = file.read(frame_size)
        is_compressed = content.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content) if is_compressed else content
        )
    else:
        file.seek(0)
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        file, read_across_frames=True
    )
    stream = io.BufferedReader(reader, 2**17)
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF
        ):
            raise ValueError(
                f"The WARC record {headers.get('warc-record-id', '')} is cut off or malformed."
            )
        yield headers, block
