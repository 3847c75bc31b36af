"""Group the spelling variants of a word under its canonical form.

Two words at edit distance 1 have the same first half or the same last half, so both halves serve as blocking keys.
Each key maps to a sorted list of the remainders of its words, which :mod:`anchorline.llm.sorted_scan` searches.
Removing a common prefix or suffix preserves edit distance, so oversized lists are split recursively in the same way.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from anchorline.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from anchorline.llm.frames import (
    broadcast_or_salted_join,
    salted_join,
    settle,
    prepare_texts,
)
from anchorline.llm.sorted_scan import one_edit_pairs
from anchorline.operators.events import union_by_name

# Regex character class for words: the ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5
MAX_LIST_LETTERS = 1 << 16

_SCAN_BATCH_SIZE = 1 << 15
# Words in a list share the prefix ``head`` and suffix ``tail``, with ``size`` or ``size + 1`` letters in between.
_LIST_KEY_COLUMNS = ("size", "head", "tail")


def extract_word_occurrences(
    documents: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing only A-Z.

    Null texts have no words, and long texts are not truncated. Rows with a null ``doc_id`` are dropped, and duplicate
    ids are deduplicated by keeping the greatest text. Other columns are ignored, and empty input returns no rows.
    """
    matches = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words = prepare_texts(documents).select("doc_id", explode(matches).alias("word"))
    # translate() is slow, so use it only where lower() could also change non-ASCII letters.
    translated = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = octet_length("word") == length("word")
    return words.withColumn("word", when(is_ascii, lower("word")).otherwise(translated))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance_ratio: float = DOMINANCE_RATIO,
    list_letters: int = MAX_LIST_LETTERS,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    Each row has the word's count ``n`` and the number ``n_near`` of qualifying words at edit distance 1. The most
    frequent of these neighbours becomes its ``form`` if the neighbour's count, ``form_n``, is at least
    ``dominance_ratio`` times ``n``; otherwise both are null. Ties are broken by code point order. Following ``form``
    links transitively gives the ``root``, which identifies the word's group.

    Null words and other columns are ignored, long words are not truncated, and empty input returns no rows.
    """
    if dominance_ratio <= 1:
        raise ValueError("a form must be commoner than its variants")
    word_counts = (
        occurrences.where(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = settle(word_counts.where(col("n") >= min_count), "vocabulary")
    most_frequent = F.min(
        struct((-col("near_n")).alias("rarity"), "near", "near_n")
    ).alias("best")
    neighbours = (
        find_similar_words(vocabulary, list_letters)
        .groupBy("word")
        .agg(count("*").alias("n_near"), most_frequent)
    )
    form = when(col("best.near_n") >= dominance_ratio * col("n"), col("best"))
    forms = vocabulary.join(neighbours, "word", "left").withColumns(
        {
            "form": form["near"],
            "form_n": form["near_n"],
            "n_near": coalesce("n_near", lit(0)),
        }
    )
    return _resolve_root_forms(settle(forms.drop("best"), "forms")).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_similar_words(
    vocabulary: DataFrame, list_letters: int = MAX_LIST_LETTERS
) -> DataFrame:
    """Pair each ``word`` with every word ``near`` at edit distance 1 and that word's count ``near_n``.

    ``vocabulary`` must be a materialized table of distinct ``word`` values and their counts ``n``. No task scans a list
    of more than ``list_letters`` letters, unless its words differ in at most two letters.
    """
    size_expr = "explode(sequence(greatest(length(word) - 1, 0), length(word))) AS size"
    pending = _split_entries_by_half(
        vocabulary.selectExpr(
            size_expr, "'' AS head", "'' AS tail", "word AS rest", "n"
        )
    )
    finished = []
    while True:
        pending = pending.withColumn("list", xxhash64(*_LIST_KEY_COLUMNS))
        list_sizes = (
            pending.where("size > 1")
            .groupBy("list")
            .agg(count("*"), F.sum(length("rest")))
        )
        oversized = list_sizes.toDF("list", "words", "letters").where(
            f"words > 1 AND letters > {list_letters}"
        )
        oversized = settle(oversized.select("list", "words"), "long-lists")
        if oversized.isEmpty():
            break
        flagged = broadcast_or_salted_join(pending, oversized, "list", ["rest"], "left")
        is_oversized = expr("words IS NOT NULL AND size > 1")
        finished.append(flagged.where(~is_oversized))
        pending = settle(_split_entries_by_half(flagged.where(is_oversized)), "halved")
    sorted_words = sort_array(collect_set(struct("rest", "n")))
    lists = (
        union_by_name([*finished, pending])
        .groupBy(*_LIST_KEY_COLUMNS)
        .agg(sorted_words.alias("words"))
    )
    return (
        lists.where("size(words) > 1")
        .mapInArrow(_scan, "word string, near string, near_n bigint")
        .distinct()
    )


def _split_entries_by_half(entries: DataFrame) -> DataFrame:
    """Emit each entry twice: keyed by the first half of ``rest``, and keyed by the last half."""
    by_prefix = "size - half, head || left(rest, half), tail, substring(rest, half + 1)"
    by_suffix = "half, head, right(rest, size - half) || tail, left(rest, length(rest) - (size - half))"
    with_midpoint = entries.selectExpr("*", "INT(size DIV 2) AS half")
    return with_midpoint.selectExpr(
        f"stack(2, {by_prefix}, {by_suffix}) AS (size, head, tail, rest)", "n"
    )


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            lengths_to_offsets(batch["words"].value_lengths()), _SCAN_BATCH_SIZE
        ):
            lists = batch[row_slice]
            offsets, (remainders, counts) = (
                lengths_to_offsets(lists["words"].value_lengths()),
                lists["words"].flatten().flatten(),
            )
            pairs = one_edit_pairs(remainders.to_numpy(zero_copy_only=False), offsets)
            word_idx, near_idx = np.concatenate([pairs, pairs[::-1]], axis=1)
            prefix, suffix = (
                lists[name].take(offsets_to_row_indices(offsets)[word_idx])
                for name in ("head", "tail")
            )
            full_words = [
                pc.binary_join_element_wise(prefix, remainders.take(idx), suffix, "")
                for idx in (word_idx, near_idx)
            ]
            yield pa.record_batch(
                [*full_words, counts.take(near_idx)], ["word", "near", "near_n"]
            )


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` links to each word's root. Counts grow geometrically along a chain, so few joins are needed."""
    edges = forms.where("form IS NOT NULL").selectExpr(
        "word AS root", "form AS further"
    )
    resolved = [forms.where("form IS NULL").withColumn("root", col("word"))]
    unresolved = forms.where("form IS NOT NULL").withColumn("root", col("form"))
    while not unresolved.isEmpty():
        joined = settle(
            salted_join(unresolved, edges, "root", ["word"], "left"), "roots"
        )
        resolved.append(joined.where("further IS NULL").drop("further"))
        unresolved = (
            joined.where("further IS NOT NULL")
            .drop("root")
            .withColumnRenamed("further", "root")
        )
    return union_by_name(resolved)
