"""Test line deduplication against brute-force pairwise edit distances."""

import random

import duckdb
import pyarrow as pa
import pytest

from anchorline.llm.line_dedup import duplicate_lines, remove_duplicate_lines
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, generate_text

# DuckDB computes edit distance over bytes, so map each multi-byte character to a single ASCII letter.
ASCII_TRANSLATION = str.maketrans("é漢😀", "EHS")


def brute_force_duplicate_lines(
    texts: dict[int, str], max_edits: int
) -> set[tuple[int, int]]:
    rows = [
        {
            "doc_id": doc_id,
            "line_no": line_no,
            "line": line.translate(ASCII_TRANSLATION),
        }
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
        if line.strip()
    ]
    connection = duckdb.connect()
    connection.register("lines", pa.Table.from_pylist(rows))
    join_condition = f"(b.doc_id, b.line_no) < (a.doc_id, a.line_no) AND levenshtein(a.line, b.line) <= {max_edits}"
    return set(
        connection.sql(
            f"SELECT DISTINCT a.doc_id, a.line_no FROM lines a, lines b WHERE {join_condition}"
        ).fetchall()
    )


def add_typos(rng: random.Random, line: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[position + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_match_brute_force(spark, max_edits):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices("abc é漢", k=length))
        for length in [*range(12), *range(12, 70, 2)]
    ]
    texts = {
        doc_id: "\n".join(add_typos(rng, line) for line in rng.choices(lines, k=8))
        for doc_id in range(-30, 30)
    }
    duplicates = duplicate_lines(documents(spark, texts), max_edits).collect()
    assert sorted((row.doc_id, row.line_no) for row in duplicates) == sorted(
        brute_force_duplicate_lines(texts, max_edits)
    )
    assert all(tuple(row.earlier) < (row.doc_id, row.line_no) for row in duplicates)
    assert {row.distance for row in duplicates} == set(range(max_edits + 1))


def test_removes_duplicate_lines_and_preserves_other_columns(spark):
    long_line = generate_text(random.Random(4), 20_000)
    texts = {
        1: f"first line\n\n{long_line}\n",
        2: f"first lime\n\n{long_line[:777]}{long_line[778:]}\nits own\n \nits own",
        3: f"{long_line[:50]}##{long_line[52:]}",
        4: "first line",
        5: None,
        6: "",
    }
    rows = remove_duplicate_lines(documents(spark, texts)).collect()
    expected = {doc_id: ([], text) for doc_id, text in texts.items()} | {
        2: ([0, 2, 5], "\nits own\n "),
        4: ([0], ""),
    }
    assert sorted(
        (row.doc_id, (row.removed_lines, row.text)) for row in rows
    ) == sorted(expected.items())
    assert all(
        row.document[name] == 7 for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def test_empty_table(spark):
    assert remove_duplicate_lines(documents(spark, {})).collect() == []
