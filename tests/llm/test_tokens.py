"""Test encoding against the reference tokenizer, token store round trips, and packing against a sequential reference."""

import collections
import functools
import itertools
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models

from anchorline.llm.packing import (
    split_into_pieces,
    pack_pieces,
    plan_bins,
    assemble_sequences,
)
from anchorline.llm.token_store import StorageLayout, write_token_store
from anchorline.llm.tokenizing import ID_TYPE, WordEncoder, get_tokenizer_path
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, generate_text

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *"aB1.,'   \n\n\t\r\x0b\x1c\0éΣİ漢😀\x85\xa0́ 　﻿",
    "'s",
    "the",
    "<|endoftext|>",
]
FRAGMENTS += [*'!?-"(=&_|×÷ßÿ', "\u0338"]


@functools.cache
def tokenizers(name: str) -> tuple[Tokenizer, WordEncoder]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), WordEncoder(tokenizer_json)


def encode_documents(
    name: str, texts: dict[int, str | None], eos_id: int
) -> dict[int, list[int]]:
    encode = functools.partial(tokenizers(name)[0].encode, add_special_tokens=False)
    return {
        doc_id: [*encode(text or "").ids, eos_id]
        for doc_id, text in sorted(texts.items())
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    corpus = [
        None,
        "",
        " ",
        generate_text(rng, 20_000),
        *["same text"] * 600,
        *(generate_text(rng, n % 30) for n in range(300)),
    ]
    return dict(zip(rng.sample(range(-5000, 5000), len(corpus)), corpus))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=8)
)
def test_per_word_encoding_matches_full_text_encoding(name, batch):
    tokenizer, encoder = tokenizers(name)
    ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]
    assert [
        ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ] == expected


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_encodes_all_latin1_and_punctuation_pairs(name):
    tokenizer, encoder = tokenizers(name)
    pairs = itertools.product(map(chr, range(256)), string.punctuation)
    text = "\n".join(f"a{char}{punct}s {char}{punct}{punct}" for char, punct in pairs)
    assert encoder._by_word
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"q": 0, " ": 1, "q ": 2}, [("q", " ")]))
    assert WordEncoder(tokenizer.to_str()).encode(pa.array([" q q q q", " q"]))[
        0
    ].tolist() == [1, 2, 2, 2, 0, 1, 0]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store(spark, tmp_path, texts, encoding, stored_as):
    layout = StorageLayout(
        encoding, row_group_bytes=4096, page_bytes=1024, page_documents=16
    )
    store = write_token_store(
        documents(spark, texts),
        str(tmp_path),
        get_tokenizer_path(WORD_LEVEL),
        2,
        layout,
        shards=3,
    )
    expected = encode_documents(WORD_LEVEL, texts, 2)
    offsets = itertools.accumulate(map(len, expected.values()), initial=0)
    expected_rows = [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(expected.items(), offsets)
    ]
    assert sorted(store.documents().collect()) == expected_rows

    stream = [token for ids in expected.values() for token in ids]
    for start, stop in [(17, len(stream) - 50), (5, 6), (len(stream), len(stream) + 9)]:
        assert [
            token
            for row in sorted(store.tokens(start, stop).collect())
            for token in row.ids
        ] == stream[start:stop]

    files = [
        pq.ParquetFile(file) for file in sorted((tmp_path / "shards").glob("*.parquet"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(expected)
    column_chunks = [
        file.metadata.row_group(group).column(4)
        for file in files
        for group in range(file.num_row_groups)
    ]
    assert len(column_chunks) > len(files) == 3
    assert all(
        chunk.has_offset_index and chunk.has_column_index for chunk in column_chunks
    )
    assert stored_as in max(column_chunks, key=lambda chunk: chunk.num_values).encodings
    plan = (
        store.documents()
        .where("doc_id = 7")
        .drop("ids")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop())
        if paired_length := max(
            (length for length in large_lengths if length + fills[-1] <= capacity),
            default=0,
        ):
            large_lengths.remove(paired_length)
            fills[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (fill for fill in fills if fill + length <= capacity), default=0
        ):
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


@settings(max_examples=500)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_bin_plan_matches_sequential_packing(lengths):
    fills = collections.Counter()
    for run in plan_bins(collections.Counter(lengths), 30):
        for i in range(run.count):
            assert (
                fills[run.first_bin + i // run.per_bin]
                == run.first_offset + i % run.per_bin * run.length
            )
            fills[run.first_bin + i // run.per_bin] += run.length
    assert sorted(fills.values()) == reference_bin_fills(lengths, 30)


def test_packed_sequences_contain_every_document(spark, texts):
    pieces_df = split_into_pieces(
        documents(spark, texts), get_tokenizer_path(BYTE_LEVEL), 0, capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            dict.fromkeys(
                [*CONFLICTING_COLUMN_NAMES[3:], "count", "rank", "offset"], lit(1)
            )
        ),
        capacity=64,
    )
    rows = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = collections.defaultdict(list)
    for row in rows:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == encode_documents(BYTE_LEVEL, texts, 0)
    assert sorted(map(len, sequences.values())) == reference_bin_fills(
        [row.length for row in rows], 64
    )


def test_invalid_lengths_get_null_offset(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    assert [
        row.offset
        for row in pack_pieces(pieces_df, capacity=8).orderBy("doc_id").collect()
    ] == [None, None, None, 0]


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, {})
    tokenizer_path = get_tokenizer_path(BYTE_LEVEL)
    assert (
        write_token_store(empty_df, str(tmp_path), tokenizer_path, 0)
        .documents()
        .collect()
        == []
    )
    assert pack_pieces(split_into_pieces(empty_df, tokenizer_path, 0)).collect() == []
