"""Collocation mining: finds phrases whose words strongly co-occur, such as names, terms and fixed expressions.

A phrase's score is its minimum symmetric conditional probability over all split points, which measures how well the
left and right parts predict each other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, row_number

from anchorline.functions.aggregates import as_columns, highest
from anchorline.llm.frames import hash_bucket, settle
from anchorline.llm.phrase_counts import count_phrases
from anchorline.operators.events import union_by_name

MIN_COUNT = 10
TOP_K = 2000
SUBSUMED_PERCENT = 50
COMMON_PARTS = 10_000

_MAX_BROADCAST_PART_BYTES = 1000
_RANKING_BUCKETS = 256

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), counts AS (
    SELECT lang, words, count(*) AS f FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM (SELECT *, unnest([1, 2, 3]) AS size FROM split)
    ) GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts WHERE f >= 10
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    WHERE NOT EXISTS (
        FROM cuts longer
        WHERE longer.lang = c.lang AND len(longer.words) = 3 AND longer.words[longer.k:longer.k + 1] = c.words
            AND 100 * longer.a >= 50 * c.a
    )
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def mine_collocations(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    top: int = TOP_K,
    subsumed_percent: int = SUBSUMED_PERCENT,
) -> DataFrame:
    """Rank each language's phrases that occur at least ``min_count`` times, using :func:`rank_collocations`.

    Null text is treated as empty, long text is not truncated, and a null language becomes ``und``. Rows with a null
    ``doc_id`` are dropped, and the rest are deduplicated by ID, keeping the greatest text. Other columns are ignored,
    and empty input produces no rows.
    """
    return rank_collocations(count_phrases(documents, min_count), top, subsumed_percent)


def rank_collocations(
    phrase_counts: DataFrame, top: int = TOP_K, subsumed_percent: int = SUBSUMED_PERCENT
) -> DataFrame:
    """Return the ``top`` bigrams and trigrams per language, given the output of :func:`count_phrases`.

    Each row has ``lang``, a 1-based ``rank``, the ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the left
    and right parts at its lowest-scoring split, the language's total word count ``n``, and the exact ``score``
    ``floor(1000000 * a * a / (l * r))``. If splits tie, the first is used. Rank ties are broken by descending count,
    then by UTF-8 byte order.

    A bigram is excluded if a trigram containing it accounts for at least ``subsumed_percent`` of its occurrences.
    """
    phrases = phrase_counts.selectExpr(
        "lang", "array_join(words, ' ') AS phrase", "count", "size(words) AS size"
    )
    splits = phrases.where("size > 1").selectExpr(
        "*", "count AS a", "explode(sequence(1, size - 1)) AS cut"
    )
    stack_args = "TRUE, substring_index(phrase, ' ', cut), FALSE, substring_index(phrase, ' ', cut - size)"
    parts = splits.selectExpr(
        "lang", "phrase", "a", "cut", f"stack(2, {stack_args}) AS (is_first, part)"
    )
    part_counts = phrases.where("size IN (1, 2)").selectExpr(
        "lang", "phrase AS part", "count"
    )
    containing_trigram_counts = parts.where("contains(part, ' ')").selectExpr(
        "lang", "part AS phrase", "a AS longer"
    )

    aggregates = {"a": highest("a"), "longer": highest("longer")}
    score_exprs = []
    for split in (1, 2):
        aggregates[f"l{split}"] = highest("count").where(f"cut = {split} AND is_first")
        aggregates[f"r{split}"] = highest("count").where(
            f"cut = {split} AND NOT is_first"
        )
        score_exprs.append(
            f"1000000 * {_cast_to_decimal('a')} * a DIV ({_cast_to_decimal(f'l{split}')} * r{split}) AS score{split}"
        )
    scored = (
        union_by_name(
            [_join_part_counts(parts, part_counts), containing_trigram_counts]
        )
        .groupBy("lang", "phrase")
        .agg(*as_columns(aggregates))
        .where(f"longer IS NULL OR 100 * longer < {subsumed_percent} * a")
        .selectExpr("*", *score_exprs)
    )
    min_split_exprs = [
        f"IF(score2 < score1, {name}2, {name}1) AS {name}"
        for name in ("l", "r", "score")
    ]
    top_phrases = _top_per_language(
        scored.selectExpr("lang", "phrase", "a", *min_split_exprs), top
    )
    word_totals = phrase_counts.where("size(words) = 0").selectExpr(
        "lang", "count AS n"
    )
    return settle(
        top_phrases.join(word_totals, "lang").select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score"
        ),
        "phrases",
    )


def _cast_to_decimal(expression: str) -> str:
    return f"CAST({expression} AS DECIMAL(38, 0))"


def _join_part_counts(parts: DataFrame, part_counts: DataFrame) -> DataFrame:
    """Join each part's ``count``. Only frequent parts cause skew, so the most frequent short ones are broadcast."""
    short_parts = part_counts.where(
        f"octet_length(lang) + octet_length(part) <= {_MAX_BROADCAST_PART_BYTES}"
    )
    hot_parts = settle(
        short_parts.orderBy(desc("count")).limit(COMMON_PARTS), "common-parts"
    )
    broadcast_joined = parts.join(broadcast(hot_parts), ["lang", "part"], "left")
    remaining_joined = (
        broadcast_joined.where("count IS NULL")
        .drop("count")
        .join(part_counts, ["lang", "part"])
    )
    return broadcast_joined.where("count IS NOT NULL").unionByName(remaining_joined)


def _top_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Take the top phrases per hash bucket, then per language, so that no task sorts all phrases of a language."""
    for partition_cols in (["lang", hash_bucket(_RANKING_BUCKETS, "phrase")], ["lang"]):
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        scored = scored.withColumn(
            "rank", row_number().over(window).cast("long")
        ).where(col("rank") <= top)
    return scored
