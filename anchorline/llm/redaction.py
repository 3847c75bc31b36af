"""The texts without the personal data that was found in them, with built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    format_string,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from anchorline.llm.frames import prepare_texts

_CHUNK_SIZE = 1024


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``n_masked`` for every document, with a tag such as ``[EMAIL]`` in place of each span.

    ``spans`` are those of :func:`anchorline.llm.personal_data.find_personal_data`, or any choice of them. Spans that
    overlap or repeat get one tag: that of the first, then of the longest, then the first by name.

    A null text is empty, and a long one takes time in proportion. Rows without ``doc_id`` are left out, and rows with
    one id count once, by the greatest text. Empty spans, spans with a null and other columns are ignored, and an empty
    table gives no rows.
    """
    # Finding a code point in UTF-8 takes a scan from the start, so the text is cut into chunks of a known length.
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    texts = prepare_texts(documents).join(_build_masks(spans), "doc_id", "left")
    texts = texts.withColumn("chunks", when(col("masks").isNotNull(), chunks))

    def between(start: Column, end: Column) -> Column:
        touched = sequence(
            (start / _CHUNK_SIZE).cast("int"), (end / _CHUNK_SIZE).cast("int")
        )
        around = array_join(transform(touched, lambda chunk: get("chunks", chunk)), "")
        return substring(
            around, (start % _CHUNK_SIZE + 1).cast("int"), (end - start).cast("int")
        )

    pieces = transform(
        "masks",
        lambda mask: concat(between(mask["kept_from"], mask["start"]), mask["tag"]),
    )
    masked = concat(array_join(pieces, ""), between(col("last_end"), length("text")))
    n_masked = coalesce(array_size("masks"), lit(0))
    return texts.select(
        "doc_id", coalesce(masked, "text").alias("text"), n_masked.alias("n_masked")
    )


def _build_masks(spans: DataFrame) -> DataFrame:
    """For each document, its ``masks`` in order, each with the start of the text before it, and the ``last_end``."""
    earlier = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    reached = coalesce(
        F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    usable = (
        spans.select("doc_id", "kind", "start", "end")
        .dropna()
        .where(col("start") < col("end"))
    )
    mask = struct(
        "start", "kept_from", format_string("[%s]", upper("kind")).alias("tag")
    )
    masks = sort_array(collect_list(when(col("kept_from") <= col("start"), mask)))
    by_text = usable.withColumn("kept_from", reached).groupBy("doc_id")
    return by_text.agg(masks.alias("masks"), F.max("end").alias("last_end"))
