"""Jobs that run each operator on its full input table in a source directory, with production settings.

For large outputs, such as texts, payloads or token ids, the job reports sizes and checksums instead.
"""

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    min_by,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
)

from anchorline.llm.collocations import mine_collocations
from anchorline.llm.decontamination import benchmark_matches
from anchorline.llm.frames import settle
from anchorline.llm.line_dedup import remove_duplicate_lines
from anchorline.llm.near_dedup import near_duplicate_classes
from anchorline.llm.neighbours import build_index
from anchorline.llm.packing import split_into_pieces, pack_pieces
from anchorline.llm.personal_data import (
    DISCOVERED_KIND,
    KINDS,
    RULES,
    find_personal_data,
)
from anchorline.llm.substring_dedup import remove_repeated_words
from anchorline.llm.suffix_array_dedup import remove_repeated_bytes
from anchorline.llm.token_store import write_token_store
from anchorline.llm.tokenizing import ID_TYPE, get_tokenizer_path
from anchorline.llm.toxicity import ClassifierChain, classify, fit_chain
from anchorline.llm.warc import read_payloads, resolve_revisits, write_archives
from anchorline.sources.scratch import make_scratch_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 2
CATEGORIES = ("quality", "toxic")

# DuckDB reference queries for two of the jobs. The tests compare the jobs' output against them.
WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        min(page_id) OVER (PARTITION BY payload) AS first
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, i // 4 * 5 + 1, 5))::INT >> (15 - i % 4 * 5)) & 31)
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = first, 'response', 'revisit') AS record_type, nullif(first, page_id) AS refers_to,
    NULL::VARCHAR AS problem
FROM payloads
"""
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER next_words AS ahead FROM words
    WINDOW next_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT *, place + 50 <= n_words AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives, with revisit records for duplicate payloads, and report the records read back."""
    archive_dir = make_scratch_path(spark, "archives")
    write_archives(table(spark, source, "pages"), archive_dir)
    records = resolve_revisits(
        read_payloads(spark, archive_dir).drop("payload", "url", "file")
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def best_fit_packing(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, and report the position and checksum of each piece."""
    pieces = split_into_pieces(
        table(spark, source, "documents"),
        get_tokenizer_path(PACKING_VOCABULARY),
        PACKING_END_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_store_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents to a token store, read them back, and report the position and checksum of each."""
    documents = table(spark, source, "documents")
    tokenizer_path = get_tokenizer_path(STORE_VOCABULARY)
    stored = write_token_store(
        documents, make_scratch_path(spark, "tokens"), tokenizer_path, STORE_END_ID
    ).documents()
    return settle(
        stored.mapInArrow(
            _compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
        ),
        "checksums",
    )


def _compute_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype(ID_TYPE)) for ids in batch["ids"]
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word windows that occur in an earlier document, and report a checksum of the remaining words."""
    deduplicated = remove_repeated_words(table(spark, source, "documents"))
    normalized_text = trim(regexp_replace("text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, and report a checksum of the remaining bytes."""
    deduplicated = remove_repeated_bytes(table(spark, source, "documents"))
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    deduplicated = remove_duplicate_lines(
        table(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", size("removed_lines").cast("long").alias("n_removed"), "text"
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = table(spark, source, "embeddings")
    return build_index(embeddings).search(embeddings.where("vec_id % 20 = 0"), k=20)


def decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and report the best-aligned item for each."""
    documents = table(spark, source, "documents")
    matches = benchmark_matches(documents, table(spark, source, "benchmark"))
    closest = min_by(
        struct("item_id", "score", "similarity"), struct(-col("score"), "item_id")
    )
    best_matches = matches.groupBy("doc_id").agg(closest.alias("closest"))
    all_documents = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(best_matches, "doc_id", "left")
    )
    return all_documents.select(
        "doc_id", col("closest").isNotNull().alias("contaminated"), "closest.*"
    )


def toxicity_chain(spark: SparkSession, source: str) -> ClassifierChain:
    """Fit a classifier chain over the categories in the source's labels."""
    return fit_chain(
        table(spark, source, "documents"), table(spark, source, "labels"), CATEGORIES
    )


def toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is high enough to reject the document."""
    chain = toxicity_chain(spark, source)
    probabilities = col("probabilities")
    prediction_columns = chain.flags("toxic", probabilities).alias(
        "toxic"
    ), probabilities["toxic"].alias("toxic_probability")
    return classify(table(spark, source, "documents"), chain).select(
        "doc_id", *prediction_columns
    )


def near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep from each cluster."""
    clusters = near_duplicate_classes(table(spark, source, "documents"))
    return clusters.withColumn("keep", col("doc_id") == col("class_id"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts by kind and a checksum of rule-based spans."""
    documents = table(spark, source, "documents")
    formatted_span = concat_ws(":", "kind", "start", "end").alias("listed")
    span = struct(
        "start",
        array_position(lit(list(KINDS)), col("kind")).alias("order"),
        "kind",
        formatted_span,
    )
    spans_by_document = (
        find_personal_data(documents)
        .spans.groupBy("doc_id")
        .agg(sort_array(collect_list(span)).alias("found"))
    )
    all_documents = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(spans_by_document, "doc_id", "left")
    )

    def build_count_expr(kind: str) -> str:
        return f"coalesce(array_size(filter(found, span -> span.kind = '{kind}')), 0L) AS n_{kind}"

    rule_spans_expr = f"concat_ws(',', filter(found, span -> span.kind <> '{DISCOVERED_KIND}').listed)"
    span_exprs = (
        f"sha2({rule_spans_expr}, 256) AS base_sha256",
        "concat_ws(',', found.listed) AS spans",
    )
    return all_documents.selectExpr(
        "doc_id",
        *map(build_count_expr, RULES),
        *span_exprs,
        build_count_expr(DISCOVERED_KIND),
    )


def collocations(spark: SparkSession, source: str) -> DataFrame:
    """Return the 2,000 highest-scoring two- or three-word collocations in each language."""
    return mine_collocations(table(spark, source, "documents"))
