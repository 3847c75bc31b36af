"""Benchmark decontamination: find benchmark items in training documents, including edited or paraphrased copies.

Word triples from the items serve as seeds. Both contiguous and spaced seeds are used, to tolerate dense and regular
edits. Seeds that are likely to occur by chance, given the corpus word frequencies, are dropped. Each remaining hit
pairs a document passage with an item, and the pair is verified by Smith-Waterman alignment.
Rarity is estimated from unigram frequencies because an item that leaked a million times has no rare n-grams.

A small benchmark is broadcast, so documents are not shuffled. For a large one, only Bloom filters of at most 32 MB are
broadcast. Documents that may contain a seed are then materialized and joined only to the items they share a seed with.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, expr, struct, to_json

from anchorline.llm.arrays import to_list_array, offsets_to_row_indices, split_batches
from anchorline.llm.frames import (
    hash_bucket,
    clean_text,
    cogroup_by_key,
    digest,
    salted_join,
    settle,
    shared_for_now,
    prepare_texts,
)
from anchorline.llm.seeded_alignment import (
    MATCHES_SCHEMA,
    MatchCriteria,
    HashSet,
    SeedIndex,
    find_candidate_seeds,
    select_seed_shapes,
)
from anchorline.llm.units import Terms
from anchorline.operators.bloom import BloomFilter

BLOCK_BYTES = 4 << 20

_SEEDED_ITEMS_SCHEMA = "item binary, item_id long, text string, frequencies array<double>, seeds array<long>"


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that the document contains.

    Each row has ``doc_id``, ``item_id``, the best alignment's ``score``, its ratio to the score of an exact copy
    (``similarity``), and the number of document words up to the end of the alignment (``end_word``). Case and
    punctuation are ignored. Documents are scanned twice, regardless of benchmark size. A benchmark of up to
    ``block_bytes`` is broadcast; a larger one is joined in blocks of about that size. Both give the same result.

    Null or empty texts and items match nothing; long ones are searched and aligned without truncation. Documents with
    a null id are dropped, and duplicate ids are deduplicated by keeping the greatest text. Items that share an id
    (including null) are all searched for and reported as one item. Score ties go to the first alignment. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = prepare_texts(documents)
    items = benchmark.select(col("item_id").cast("long"), clean_text().alias("text"))
    num_blocks = items.selectExpr(_block_count_expr(block_bytes)).first().blocks
    if num_blocks == 1:
        return _match_by_broadcast(texts, items.distinct().toArrow(), criteria)
    seeded_items = _build_item_seeds(
        texts,
        items.distinct().withColumn(
            "block", hash_bucket(num_blocks, "item_id", "text")
        ),
        criteria,
    )
    return _match_by_join(
        _find_candidate_documents(texts, seeded_items),
        seeded_items,
        criteria,
        block_bytes,
    )


def _block_count_expr(block_bytes: int) -> str:
    """Return a SQL aggregate expression for the number of blocks needed to hold the texts."""
    return (
        f"INT(coalesce(sum(octet_length(text) + 8), 0) DIV {block_bytes} + 1) AS blocks"
    )


def _match_by_broadcast(
    texts: DataFrame, items: pa.Table, criteria: MatchCriteria
) -> DataFrame:
    terms = Terms(items["text"])
    word_hashes = terms.hashes()
    seed_index = SeedIndex(
        items["item_id"].combine_chunks(),
        word_hashes,
        terms.first,
        _compute_word_frequencies(texts, word_hashes),
        criteria,
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            broadcast_index.value.search, split_batches(batches, max_bytes=1 << 20)
        )

    with shared_for_now(texts.sparkSession, seed_index) as broadcast_index:
        return settle(
            texts.mapInArrow(search_partition, MATCHES_SCHEMA), "benchmark-matches"
        )


def _compute_word_frequencies(texts: DataFrame, word_hashes: np.ndarray) -> np.ndarray:
    """Return the relative frequency of each given word across all documents."""
    unique_hashes, inverse_indices = np.unique(word_hashes, return_inverse=True)
    vocab_size = len(unique_hashes)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in split_batches(batches):
            hashes = Terms(batch["text"]).hashes()
            counts += np.bincount(
                broadcast_vocab.value.find(hashes)[1], minlength=vocab_size + 1
            )
            counts[vocab_size] += len(hashes)
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    with shared_for_now(texts.sparkSession, HashSet(unique_hashes)) as broadcast_vocab:
        word_counts = (
            texts.select("text")
            .mapInArrow(count_partition, "word long, count long")
            .groupBy("word")
            .sum("count")
            .toArrow()
        )
    totals = np.ones(vocab_size + 1)
    totals[word_counts[0].to_numpy()] = word_counts[1].to_numpy()
    return totals[inverse_indices] / totals[vocab_size]


def _build_item_seeds(
    texts: DataFrame, items: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return the items with a unique ``item`` key, the corpus ``frequencies`` of their words, and their ``seeds``."""

    def tokenize_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms = Terms(batch["text"])
            block_ids = batch["block"].take(offsets_to_row_indices(terms.first))
            yield pa.record_batch(
                {"block": block_ids, "word": terms.hashes().view(np.int64)}
            )

    items = settle(
        items.withColumn("item", digest(to_json(struct("item_id", "text")))), "items"
    )
    item_words = settle(
        items.mapInArrow(tokenize_items, "block int, word long").distinct(),
        "item-words",
    )
    word_counts = _count_words(
        texts, BloomFilter.of(item_words, "word", item_words.count())
    )
    total_words = word_counts.where("word IS NULL").agg(F.max("count")).first()[0] or 1

    def build_block_seeds(block_items: pa.Table, block_counts: pa.Table) -> pa.Table:
        terms = Terms(block_items["text"])
        word_hashes = terms.hashes()
        count_indices = pc.index_in(
            word_hashes.view(np.int64), block_counts["word"].combine_chunks()
        )
        frequencies = (
            block_counts["count"]
            .combine_chunks()
            .take(count_indices)
            .fill_null(1)
            .to_numpy()
            / total_words
        )
        seed_index = SeedIndex(
            block_items["item_id"].combine_chunks(),
            word_hashes,
            terms.first,
            frequencies,
            criteria,
        )
        new_columns = {
            "frequencies": to_list_array(frequencies, terms.first),
            "seeds": seed_index.seeds_by_item(),
        }
        return pa.table(
            {name: block_items[name] for name in ("item", "item_id", "text")}
            | new_columns
        )

    by_block = cogroup_by_key(
        items, salted_join(item_words, word_counts, "word", ["block"]), "block"
    )
    return settle(
        by_block.applyInArrow(build_block_seeds, _SEEDED_ITEMS_SCHEMA), "seeded-items"
    )


def _count_words(texts: DataFrame, word_filter: BloomFilter) -> DataFrame:
    """Count each ``word`` that passes the Bloom filter. The row with a null ``word`` holds the count of all words."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            word_hashes, counts = np.unique(
                Terms(batch["text"]).hashes().view(np.int64), return_counts=True
            )
            passes_filter = broadcast_filter.value(word_hashes)
            yield pa.record_batch(
                {"word": word_hashes[passes_filter], "count": counts[passes_filter]}
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [counts.sum()]}
            )

    with shared_for_now(
        texts.sparkSession, word_filter.for_arrays()
    ) as broadcast_filter:
        partial_counts = texts.select("text").mapInArrow(
            count_partition, "word long, count long"
        )
        return settle(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )


def _find_candidate_documents(texts: DataFrame, seeded_items: DataFrame) -> DataFrame:
    """Return the documents that may contain a seed of any item, along with those candidate ``seeds``."""
    short_lengths_expr = (
        "collect_set(size(frequencies)) FILTER (WHERE size(frequencies) < 3)"
    )
    num_seeds, short_lengths = seeded_items.selectExpr(
        "sum(size(seeds))", short_lengths_expr
    ).first()
    seed_filter = BloomFilter.of(
        seeded_items.selectExpr("explode(seeds) AS seed"), "seed", num_seeds
    )

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            candidate_seeds = find_candidate_seeds(
                batch["text"], select_seed_shapes(short_lengths), broadcast_filter.value
            )
            yield batch.append_column("seeds", candidate_seeds).filter(
                pc.greater(pc.list_value_length(candidate_seeds), 0)
            )

    with shared_for_now(
        texts.sparkSession, seed_filter.for_arrays()
    ) as broadcast_filter:
        return settle(
            texts.mapInArrow(
                filter_partition, "doc_id long, text string, seeds array<long>"
            ),
            "suspects",
        )


def _match_by_join(
    candidates: DataFrame,
    seeded_items: DataFrame,
    criteria: MatchCriteria,
    block_bytes: int,
) -> DataFrame:
    """Search each group of candidate documents for the items that share a seed with it.

    An item is joined to a group once, however many of the group's documents contain it. If a group's items span several
    blocks, the group is replicated to each block, so a task holds about ``block_bytes`` from each side.
    """
    num_groups = candidates.selectExpr(_block_count_expr(block_bytes)).first().blocks
    candidates = candidates.withColumn("group", hash_bucket(num_groups, "doc_id"))
    exploded_seed = explode(array_distinct("seeds")).alias("seed")
    seed_hits = salted_join(
        candidates.select("group", exploded_seed).distinct(),
        seeded_items.select("item", exploded_seed),
        "seed",
        ["group"],
    )
    group_item_keys = settle(
        seed_hits.select("group", "item").distinct(), "asked-items"
    )
    group_items = settle(
        salted_join(group_item_keys, seeded_items.drop("seeds"), "item", ["group"]),
        "sought-items",
    )
    block_counts = group_items.groupBy("group").agg(
        expr(_block_count_expr(block_bytes))
    )
    bucketed_items = group_items.join(block_counts, "group").withColumn(
        "block", hash_bucket(col("blocks"), "item_id")
    )
    replicated_docs = (
        candidates.drop("seeds")
        .join(block_counts, "group")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
    )

    def search_block(texts: pa.Table, items: pa.Table) -> pa.Table:
        terms = Terms(items["text"])
        frequencies = pc.list_flatten(items["frequencies"]).to_numpy()
        seed_index = SeedIndex(
            items["item_id"].combine_chunks(),
            terms.hashes(),
            terms.first,
            frequencies,
            criteria,
        )
        return pa.Table.from_batches(
            map(seed_index.search, split_batches(texts.to_batches(), max_bytes=1 << 20))
        )

    return settle(
        cogroup_by_key(replicated_docs, bucketed_items, "group", "block").applyInArrow(
            search_block, MATCHES_SCHEMA
        ),
        "benchmark-matches",
    )
