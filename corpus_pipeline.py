"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the source folder, which holds the labels and the benchmark. Every
stage except the last preserves its input schema, regardless of column names.

Every stage drops rows with a null ``doc_id`` and deduplicates by ``doc_id``, keeping the row with the greatest text.
Null text is treated as empty, nulls in other columns pass through, texts are never truncated, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from anchorline.llm.decontamination import benchmark_matches
from anchorline.llm.frames import (
    deduplicate_by_id,
    settle,
    materialize_with_cleanup,
    prepare_texts,
)
from anchorline.llm.line_dedup import is_blank, remove_duplicate_lines
from anchorline.llm.near_dedup import near_duplicate_classes
from anchorline.llm.packing import split_into_pieces, pack_pieces, assemble_sequences
from anchorline.llm.queries import (
    PACKING_END_ID,
    PACKING_VOCABULARY,
    table,
    toxicity_chain,
)
from anchorline.llm.tokenizing import get_tokenizer_path
from anchorline.operators.anchors import BROADCAST_KEYS
from anchorline.session import cluster_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on the source's labelled documents.

    The threshold is inclusive: a document that scores exactly the threshold is dropped.
    """
    chain = toxicity_chain(spark, sf_dir)
    return deduplicate_by_id(docs).where(~chain.flags("toxic", chain.probabilities()))


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, and any documents left blank as a result.

    An ``int`` or ``bigint`` column named ``n_chars`` is treated as the text length and updated when the text changes.
    """
    cleaned = remove_duplicate_lines(docs)
    is_changed = size("removed_lines") > 0
    document = col("document").withField("text", col("text"))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        document = document.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered = cleaned.where(~(is_changed & is_blank(col("text"))))
    return filtered.select(
        when(is_changed, document).otherwise(col("document")).alias("document")
    ).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each cluster of exact and near duplicates.

    Line deduplication removes exactly the lines that a near duplicate shares with its original, which masks their
    similarity. Documents are therefore compared twice: first on their source text, then on their current text.
    """
    restored = _restore_original_text(docs, table(spark, sf_dir, "documents"))
    docs = _exclude_rejected(docs, _find_near_duplicates(restored))
    return _exclude_rejected(docs, _find_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return _exclude_rejected(
        docs, benchmark_matches(docs, table(spark, sf_dir, "benchmark"))
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 2048 tokens."""
    pieces = pack_pieces(
        split_into_pieces(docs, get_tokenizer_path(PACKING_VOCABULARY), PACKING_END_ID)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _find_near_duplicates(docs: DataFrame) -> DataFrame:
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: near_duplicate_classes(docs).where("class_id < doc_id"),
        "copies",
    )


def _restore_original_text(docs: DataFrame, source_docs: DataFrame) -> DataFrame:
    """Return the source text of each document whose lines all occur in that text. Only line hashes are shuffled."""
    current = prepare_texts(docs)
    original = prepare_texts(source_docs)
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    original_hashes = original.select("doc_id", line_hashes.alias("had"))
    current_hashes = current.select("doc_id", line_hashes.alias("has"))
    return _exclude_rejected(
        original,
        original_hashes.join(current_hashes, "doc_id", "left").where(
            "has IS NULL OR size(array_except(has, had)) > 0"
        ),
    )


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join against the rejected ids, broadcasting them when small enough to avoid shuffling the documents."""
    rejected_ids = settle(rejected.select("doc_id"), "rejected")
    return deduplicate_by_id(docs).join(
        (
            broadcast(rejected_ids)
            if rejected_ids.count() <= BROADCAST_KEYS
            else rejected_ids
        ),
        "doc_id",
        "left_anti",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_duplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output as Parquet.

    Once a stage's output is written, its input and intermediate results are deleted.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline on a source folder, and write its training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(cluster_session(), args.source)).write.parquet(args.output)


if __name__ == "__main__":
    main()
