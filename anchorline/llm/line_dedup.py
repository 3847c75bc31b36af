"""Line-level fuzzy deduplication by edit distance, using only built-in Spark functions.

A *variant* of a line marks ``max_edits`` positions and deletes zero or one character at each. Two lines are within that
many insertions, deletions or substitutions if and only if they share a variant. All lines that share a variant are thus
near-duplicates of each other, so each only needs to be compared with the earliest one.

A line has twice as many variants as characters, so the last edit position is narrowed down in stages: first a half is
masked, then a block within it, then a character. Only keys that still match another line's are refined, with no loss
of recall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from anchorline.llm.frames import (
    clean_text,
    digest,
    deduplicate_by_id,
    settle,
    filter_shared_keys,
    prepare_texts,
)
from anchorline.operators.changes import AffectedKeys

MAX_EDITS = 1


def duplicate_lines(documents: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Find lines within ``max_edits`` character edits of an earlier line, in the same document or a lower ``doc_id``.

    Each row has ``doc_id``, a zero-based ``line_no``, a matching ``earlier`` line as a struct of those two fields, and
    the edit ``distance``. Lines are split on line feeds and compared against the original input, so the earlier line
    may itself be a duplicate. Blank lines are never duplicates. Cost grows as line length to the power ``max_edits``.

    Null texts have no lines, and long lines are compared without truncation. Rows with a null ``doc_id`` are dropped,
    and duplicate ids are deduplicated by keeping the greatest text. Other columns are ignored, and empty input returns
    no rows.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = prepare_texts(documents)
    digests = settle(
        _explode_lines(texts).select("line", digest("text").alias("digest")),
        "line-digests",
    )
    exact_duplicates = filter_shared_keys(digests, "digest", "line").where(
        "least < line"
    )
    duplicates = exact_duplicates.select("line", "least", lit(0).alias("distance"))
    if max_edits:
        duplicates = duplicates.union(_find_near_duplicates(texts, max_edits))
    return settle(
        duplicates.select("line.*", col("least").alias("earlier"), "distance"),
        "duplicate-lines",
    )


def remove_duplicate_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Remove the lines found by :func:`duplicate_lines` from each document.

    Returns one row per document with ``doc_id``, the line numbers in ``removed_lines``, the remaining ``text`` (null
    stays null), and the full input row as the ``document`` struct.
    """
    documents = deduplicate_by_id(documents)
    sorted_line_numbers = array_sort(collect_list("line_no")).alias("removed")
    removed_by_doc = (
        duplicate_lines(documents, max_edits).groupBy("doc_id").agg(sorted_line_numbers)
    )
    df = documents.select("doc_id", struct("*").alias("document")).join(
        removed_by_doc, "doc_id", "left"
    )
    df = df.withColumn(
        "lines",
        when(col("removed").isNotNull(), split(clean_text("document.text"), "\n")),
    )
    retained_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_line_numbers, lambda line_no: col("lines")[line_no]), "\n"
    )
    return df.select(
        "doc_id",
        coalesce("removed", array()).alias("removed_lines"),
        coalesce(deduplicated_text, "document.text").alias("text"),
        "document",
    )


def is_blank(text: Column) -> Column:
    """Return whether a text is empty or contains only ASCII whitespace."""
    return btrim(text, lit(" \t\n\v\f\r")) == ""


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    return lines.where(~is_blank(col("text"))).select(
        struct("doc_id", "line_no").alias("line"), "text"
    )


def _find_near_duplicates(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the first occurrence of each line that is within ``max_edits`` of an earlier, non-identical line."""
    candidates = _find_candidates(texts, max_edits)
    halves = _mask_half(candidates, max_edits).where(array_contains("keys", col("key")))
    blocks = _mask_block(halves, "ceil(sqrt(places))").select(
        "line", "key", "rest", "deleted", "content"
    )
    blocks = settle(
        filter_shared_keys(settle(blocks, "line-blocks"), "key", "content"),
        "shared-blocks",
    )
    variants = filter_shared_keys(
        _mask_block(blocks, "1").select("line", "key"), "key", "line"
    )
    pairs = (
        variants.where("least < line")
        .groupBy("line")
        .agg(F.min("least").alias("least"))
    )

    earlier_lines = candidates.select(
        col("line").alias("least"), col("text").alias("earlier_text")
    )
    distance = levenshtein("text", "earlier_text", max_edits).alias("distance")
    return (
        pairs.join(earlier_lines, "least")
        .join(candidates, "line")
        .select("line", "least", distance)
        .where("distance > 0")
    )


def _find_candidates(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the first occurrence, text and shared ``keys`` of each line that matches another with one half masked."""
    halves = settle(
        _mask_half(_explode_lines(texts), max_edits).select("line", "key", "content"),
        "line-halves",
    )
    candidates_by_doc = (
        filter_shared_keys(halves, "key", "content")
        .groupBy("key", "content")
        .agg(F.min("line").alias("line"))
        .groupBy("line")
        .agg(collect_list("key").alias("keys"))
        .groupBy("line.doc_id")
        .agg(collect_list(struct("line", "keys")).alias("wanted"))
    )
    candidates_by_doc = settle(candidates_by_doc, "wanted-lines")
    candidates = (
        AffectedKeys(candidates_by_doc, ["doc_id"], max_ranges=1)
        .narrow(texts, "doc_id")
        .join(candidates_by_doc, "doc_id")
    )
    candidates = candidates.select(split("text", "\n").alias("lines"), "wanted").select(
        "lines", inline("wanted")
    )
    return settle(
        candidates.select(
            "line", "keys", col("lines")[col("line.line_no")].alias("text")
        ),
        "candidate-lines",
    )


def _mask_half(lines: DataFrame, max_edits: int) -> DataFrame:
    """Enumerate all edit positions except the last, and mask the half that contains the last one.

    ``key`` hashes the unmasked text, ``rest`` is the masked text containing the last edit position, and ``deleted`` is
    the number of characters to delete there.
    """
    deletion_count = explode(array(lit(0), lit(1)))
    variants = lines.withColumns(
        {"content": xxhash64("text"), "key": lit(0), "rest": col("text")}
    )
    for _ in range(max_edits - 1):
        variants = variants.withColumn(
            "place", explode(sequence(lit(0), length("rest")))
        )
        variants = variants.withColumn("deleted", deletion_count)
        update_exprs = {
            "key": "xxhash64(key, left(rest, place))",
            "rest": "substring(rest, place + deleted + 1)",
        }
        variants = variants.withColumns(
            {name: F.expr(expr) for name, expr in update_exprs.items()}
        )
    return _mask_block(
        variants.withColumn("deleted", deletion_count), "ceil(places / 2)"
    )


def _mask_block(variants: DataFrame, width_expr: str) -> DataFrame:
    """Split the edit positions (``places``) in ``rest`` into blocks of width ``width_expr``, one row per block.

    The block becomes the new ``rest``, and the text around it is hashed into ``key``.
    """
    return (
        variants.withColumn("places", length("rest") - col("deleted") + 1)
        .where("rest <> '' OR deleted = 0")
        .withColumn("width", F.expr(width_expr).cast("int"))
        .withColumn("start", explode(sequence(lit(0), col("places") - 1, "width")))
        .withColumn(
            "key",
            F.expr(
                "xxhash64(key, places, left(rest, start), substring(rest, start + width + deleted))"
            ),
        )
        .withColumn("rest", F.expr("substring(rest, start + 1, width - 1 + deleted)"))
    )
