"""Test that jobs match their reference SQL and that each pipeline stage removes only the data it targets."""

import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import array, length, lit

from anchorline.llm import queries
from anchorline.llm.frames import settle
from anchorline.sources.scratch import make_scratch_path
from corpus_pipeline import STAGES, run
from tests.llm.corpus import documents, replace_random_words, generate_text


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["warc_round_trip", "substring_dedup"],
)
def test_job_matches_reference_sql(spark, sample, job, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{sample}/{name}.parquet')"
        )
    assert sorted(job(spark, sample).collect()) == sorted(
        connection.sql(statement).fetchall()
    )


def test_each_stage_removes_only_its_target(spark, sample):
    rng = random.Random(13)
    original = generate_text(rng, 200)
    benchmark_text = queries.table(spark, sample, "benchmark").first().text
    texts = {
        1: f"{original}\nthanks for reading",
        # The insults are synthetic test data.
        2: f"{generate_text(rng, 60)} stupid idiot, worthless pathetic loser, disgusting trash",
        3: f"{generate_text(rng, 80)}\nthanks for reading!",
        4: original,
        5: replace_random_words(rng, original, 2),
        6: f"{generate_text(rng, 80)} {benchmark_text}",
        7: generate_text(rng, 20_000),
        8: None,
    }
    docs_df = documents(spark, texts).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    for (name, stage), removed_id in zip(STAGES, [2, 4, 5, 6]):
        docs_df = settle(stage(spark, docs_df, sample), name)
        remaining_ids.remove(removed_id)
        assert docs_df.dtypes == expected_dtypes and sorted(
            row.doc_id for row in docs_df.collect()
        ) == sorted(remaining_ids)
    deduped_row = docs_df.where("doc_id = 3").first()
    assert (deduped_row.text, deduped_row.n_chars) == (
        texts[3].split("\n")[0],
        len(deduped_row.text),
    )
    assert {
        row.doc_id for row in STAGES[-1][1](spark, docs_df, sample).collect()
    } == remaining_ids


def test_removes_near_duplicate_after_line_dedup_strips_shared_lines(spark, tmp_path):
    rng = random.Random(14)
    lines = [generate_text(rng, 40) for _ in range(20)]
    unrelated_text = generate_text(rng, 300)
    near_duplicate = [*lines[:7], replace_random_words(rng, lines[7], 2), *lines[8:]]
    texts = {
        1: "\n".join(lines),
        2: "\n".join(near_duplicate),
        3: f"{lines[0]}\n{unrelated_text}",
        4: "\n".join(lines),
    }
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    # Document 4 differs from the source document with the same ID, so it must not be deduplicated on the source text.
    docs_df = documents(spark, texts | {4: generate_text(rng, 50)}).withColumn(
        "n_chars", array(lit(1))
    )
    for expected_ids, (name, stage) in zip([[1, 2, 3, 4], [1, 3, 4]], STAGES[1:]):
        docs_df = settle(stage(spark, docs_df, str(tmp_path)), name)
        assert sorted((row.doc_id, row.n_chars) for row in docs_df.collect()) == [
            (doc_id, [1]) for doc_id in expected_ids
        ]


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[1:]])
def test_downstream_stages_handle_short_and_null_texts(spark, sample, stage):
    texts = {1: "some words", 2: "other words\n\n", 3: None}
    assert sorted(
        row.doc_id for row in stage(spark, documents(spark, texts), sample).collect()
    ) == list(texts)


def test_empty_tables_return_no_rows_and_intermediates_are_cleaned_up(
    spark, sample, tmp_path
):
    for name in ("documents", "labels", "benchmark"):
        queries.table(spark, sample, name).where("false").write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    scratch_dir = Path(make_scratch_path(spark, "any")).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert run(spark, str(tmp_path)).collect() == []
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    ] == ["packing"]
