import math
import os
import random
import struct
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows
from viatica.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from viatica.llm.queries import TOKENIZER, pack_stream, packed_pieces
from viatica.llm.tokenizing import Encoder


def tokenizer_file(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def as_bytes(token_ids):
    return b"".join(struct.pack("<I", token_id) for token_id in token_ids)


def brute_force_pieces(doc_ids, texts, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in zip(doc_ids, texts):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(tokens), capacity)):
            chunk = tokens[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), as_bytes(chunk)


def sequence_lengths(packed_df, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0 and within capacity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(Path(tokenizer_file(name)).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [
        "it",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "J\u030c",
        "\u0301",
        *"Σ .!?ÀßÿÞ4",
    ]
    parts = st.one_of(
        st.sampled_from(fragments),
        st.characters(max_codepoint=255),
        st.characters(codec="utf-8"),
    )

    def check(texts):
        expected = [
            as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert list(encoder.encode(pa.array(["sliced away", *texts])[1:])) == expected

    check(
        [
            *EDGE_CASE_TEXTS[1:],
            *(f"{chr(code)}a{chr(code)} B{chr(code)}." for code in range(0x250)),
        ]
    )
    settings(max_examples=300, deadline=None, database=None)(
        given(st.lists(st.lists(parts).map("".join)))(check)
    )()


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_packer_matches_naive_bounded_best_fit(max_open):
    rng = random.Random(max_open)
    packer = BestFitPacker(100, max_open)
    free_spaces = []
    for length in (rng.randint(1, 100) for _ in range(3000)):
        best_fit = min((space for space in free_spaces if space >= length), default=100)
        if best_fit < 100:
            free_spaces.remove(best_fit)
        elif len(free_spaces) == max_open and length < 100:
            free_spaces.remove(min(free_spaces))
        if best_fit > length:
            free_spaces.append(best_fit - length)
        assert packer.place(length)[1] == 100 - best_fit
        assert packer.n_open == len(free_spaces) <= max_open


def test_packed_sequences_preserve_all_documents(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randrange(25)) for _ in range(300)),
    ]
    doc_ids = [*range(len(texts)), 3, 3, None]
    texts = [*texts, "one", "other", "unnamed"]
    pieces_df = tokenize_and_chunk(
        documents(spark, texts, doc_ids), tokenizer_file(), 1, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, max_open=16, shard_size=500)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), brute_force_pieces(doc_ids, texts, 64)
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sorted(map(len, sequences.values())) == sorted(
        4 * length for length in sequence_lengths(packed_df, 64)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_packing_is_independent_of_partitioning_and_balances_duplicates_across_shards(
    spark,
):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 60) AS length"
    )
    packed_df, repacked_df = (
        pack_pieces(df, 64, shard_size=500)
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert_same_rows(packed_df, repacked_df)
    duplicates_df = pack_pieces(
        spark.range(3000).selectExpr(
            "bigint(NULL) AS doc_id", "0 AS piece", "8 AS length"
        ),
        64,
        8,
        500,
    )
    assert (
        duplicates_df.groupBy(duplicates_df.sequence_id % 6)
        .count()
        .filter("count > 700")
        .isEmpty()
    )


@pytest.mark.parametrize("is_written", [True, False])
def test_sequences_preserve_stream_order(spark, tmp_path, is_written):
    # IDs decrease and later files are larger, so neither ID order nor Spark's file scan order matches stream order.
    stream_df = spark.range(600, numPartitions=4).selectExpr(
        "599 - id AS doc_id", "repeat('a ', int(id)) AS text"
    )
    if is_written:
        stream_df.write.parquet(f"{tmp_path}/stream", compression="none")
        stream_df = spark.read.parquet(f"{tmp_path}/stream")
    packed_df = pack_stream(stream_df, shard_size=100)
    sequence_ids = [
        row.sequence_id for row in sorted(packed_df.collect(), reverse=True)
    ]
    assert len(sequence_ids) == 600
    assert all(
        max(sequence_ids[:boundary]) < min(sequence_ids[boundary:])
        for boundary in range(100, 600, 100)
    )
    lengths = sequence_lengths(packed_df, 4096)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 6


def test_pack_stream_preserves_tokens_of_duplicate_documents(spark, many_partitions):
    long_text = generate_text(random.Random(1), 5000)
    doc_ids = [1, 2, 1, 2, None, None]
    texts = [long_text, "one text", long_text, "another text", "unnamed", None]
    packed_df = pack_stream(documents(spark, texts, doc_ids))
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        brute_force_pieces(doc_ids, texts, 4096),
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sorted(map(len, sequences.values())) == sorted(
        4 * length for length in sequence_lengths(packed_df, 4096)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(
        tokenize_and_chunk(documents(spark, []), tokenizer_file(), 1)
    ).isEmpty()
    assert pack_stream(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length"), capacity=64
        )


def test_packing_is_near_optimal_on_sample_data(spark, sample_tables, sample_texts):
    packed_df = packed_pieces(spark, sample_tables)
    pieces = brute_force_pieces(range(len(sample_texts)), sample_texts, 4096)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces],
    )
    lengths = sequence_lengths(packed_df, 4096)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 4096)
