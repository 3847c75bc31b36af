"""Detect personal data (PII), including formats that no rule covers, using only Spark built-in functions.

Regex rules match email addresses, IP addresses, card numbers and international phone numbers. These are the *seeds*.
Every identifier-like token is an *instance*, and its surrounding words form its *patterns*, such as ``call me _``.
Patterns and instances form a bipartite graph, which is scored iteratively as in Snowball (Agichtein and Gravano, 2000):

1. A pattern is scored by the confidence of its distinct instances, so duplicate texts have no effect.
2. A non-seed instance takes the score of its highest-scoring pattern.
3. A shape, such as ``(999) 999-9999``, is scored from the scores of its instances (Collins and Singer, 1999).
4. An instance whose pattern or shape meets the threshold is trusted at that score from then on, wherever it occurs.

Scores are stored as integer thousandths, so results do not depend on summation order.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from anchorline.llm.frames import (
    broadcast_or_salted_join,
    digest,
    settle,
    prepare_texts,
)


class Rule(NamedTuple):
    """A ``regex``, a prefilter character ``mark`` present in every match, and a SQL ``check`` on the ``found`` text."""

    regex: str
    mark: str = ""
    check: str = "TRUE"


_DIGITS_SQL = "regexp_replace(found, '[^0-9]', '')"
_LUHN_SUM_SQL = f"""aggregate(
    transform(split(reverse({_DIGITS_SQL}), ''), (digit, place) -> INT(digit) * (1 + place % 2)),
    0, (total, term) -> total + term - IF(term > 9, 9, 0))"""

# Matches are leftmost and non-overlapping within a kind, and those that fail their check are dropped. Lookbehinds and
# possessive quantifiers don't change the matches. They keep time linear and avoid stack overflows on very long runs.
RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": Rule(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        "forall(split(found, '[.]'), part -> try_cast(part AS INT) <= 255)",
    ),
    "card": Rule(
        r"[0-9](?:[ -]?[0-9]){11,}+",
        "",
        f"IF(length({_DIGITS_SQL}) <= 19, {_LUHN_SUM_SQL} % 10 = 0, FALSE)",
    ),
    "phone": Rule(
        r"\+[0-9][ ().0-9-]+[0-9]", "+", f"length({_DIGITS_SQL}) BETWEEN 9 AND 15"
    ),
}
DISCOVERED_KIND = "identifier"
KINDS = (*RULES, DISCOVERED_KIND)

# Matches tokens containing a digit, underscore or @. Parts may be joined by punctuation, or by spaces between digits.
_TOKEN_RULE = Rule(
    r"(?<![\p{L}0-9_@])(?<![\p{L}0-9_@][.%+/-])"
    r"(?:\+|\([0-9]{1,4}\) ?(?=[0-9]))?+"
    r"(?=(?:\p{L}++[.%+/-]?+)*+[0-9_@])"
    r"[\p{L}0-9_@]++(?:(?:[.%+/-]|(?<=[0-9])(?: ?\([0-9]{1,4}\) ?| )(?=[0-9]))[\p{L}0-9_@]++)*+"
)
_CONTEXT_CHARACTERS = 60
_CONFIDENCE_SCALE = 1000


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapped identifier discovery.

    A pattern or shape needs at least ``support`` distinct instances to be scored, and a score of at least
    ``confidence`` to be trusted. Scores are smoothed by adding one untrusted instance. Tokens shorter than
    ``min_length`` are ignored. Scoring stops after ``rounds`` iterations, or when one finds no new instances.
    """

    confidence: float = 0.7
    support: int = 3
    min_length: int = 6
    rounds: int = 5


class PersonalData(NamedTuple):
    """Detected spans and learned patterns.

    ``spans`` has ``doc_id``, ``kind``, ``start``, ``end`` (exclusive, in code points) and ``confidence``.
    ``patterns`` has one row per trusted ``pattern``, with ``is_shape``, ``instances`` (a count) and ``confidence``.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PersonalData:
    """Find the spans matched by ``RULES`` and the identifiers bootstrapped from them.

    Spans from different rules may overlap, but discovered identifiers never overlap a rule match. The confidence
    threshold is inclusive. Null text is treated as empty, and long texts are not truncated. Rows with a null ``doc_id``
    are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and empty input returns no rows.
    """
    if config.rounds < 1:
        raise ValueError("the bootstrap needs at least one round")
    mentions = settle(
        _extract_mentions(prepare_texts(documents), config.min_length), "mentions"
    )
    tokens = mentions.where(col("kind") == DISCOVERED_KIND)
    edges = (
        tokens.select("instance", inline("patterns"))
        .where("pattern IS NOT NULL")
        .distinct()
    )
    edges = settle(
        edges.withColumn("key", digest(concat_ws(":", "is_shape", "pattern"))), "edges"
    )
    seeds = (
        tokens.where("is_seed")
        .select("instance", lit(_CONFIDENCE_SCALE).cast("long").alias("trust"))
        .distinct()
    )
    trusted, patterns = _score_graph(edges, settle(seeds, "seeds"), config)

    span_columns = ["doc_id", "kind", "start", "end"]
    rule_spans = mentions.where(col("kind") != DISCOVERED_KIND).select(
        *span_columns, lit(1.0).alias("confidence")
    )
    discovered = broadcast_or_salted_join(
        tokens.where("NOT is_seed"), trusted, "instance", ["doc_id", "start"]
    )
    spans = rule_spans.union(
        discovered.select(*span_columns, col("trust") / _CONFIDENCE_SCALE)
    )
    confidence = (col("score") / _CONFIDENCE_SCALE).alias("confidence")
    return PersonalData(
        spans, patterns.select("pattern", "is_shape", "instances", confidence)
    )


def _score_graph(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted instances with their ``trust``, and the trusted patterns and shapes with their ``score``."""
    meets_threshold = col("score") >= round(_CONFIDENCE_SCALE * config.confidence)
    non_seed_edges = (
        broadcast_or_salted_join(edges, seeds, "instance", ["key"], "left")
        .where("trust IS NULL")
        .drop("trust")
    )

    def score_patterns(scored_edges: DataFrame, score_column: str) -> DataFrame:
        score = expr(f"coalesce(sum({score_column}), 0) DIV (count(*) + 1) AS score")
        pattern_scores = scored_edges.groupBy("key", "pattern", "is_shape").agg(
            count("*").alias("instances"), score
        )
        return settle(
            pattern_scores.where(col("instances") >= config.support), "patterns"
        )

    def score_instances(patterns: DataFrame) -> DataFrame:
        scored_edges = broadcast_or_salted_join(
            non_seed_edges, patterns.select("key", "score"), "key", ["instance"]
        )
        return scored_edges.groupBy("instance").agg(F.max("score").alias("score"))

    trusted = seeds
    for _ in range(config.rounds):
        contexts = score_patterns(
            broadcast_or_salted_join(
                edges.where("NOT is_shape"), trusted, "instance", ["key"], "left"
            ),
            "trust",
        )
        shapes = score_patterns(
            non_seed_edges.where("is_shape").join(
                score_instances(contexts), "instance"
            ),
            "score",
        )
        trusted_patterns = contexts.union(shapes).where(meets_threshold)
        new_instances = settle(
            score_instances(trusted_patterns).join(trusted, "instance", "left_anti"),
            "identifiers",
        )
        if new_instances.isEmpty():
            break
        trusted = trusted.union(new_instances)
    return trusted, trusted_patterns


def _extract_mentions(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the spans of rule matches and tokens, with ``instance``, ``patterns`` and ``is_seed`` for each token."""
    cumulative_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    check_clauses = " ".join(
        f"WHEN '{kind}' THEN {rule.check}" for kind, rule in RULES.items()
    )
    is_token = col("kind") == DISCOVERED_KIND
    match_features = _matches(texts).select(
        "doc_id",
        "kind",
        "place",
        length("before").alias("gap"),
        length("found").alias("length"),
        expr(f"CASE kind {check_clauses} ELSE length(found) >= {min_length} END").alias(
            "counts"
        ),
        when(is_token, digest("found")).alias("instance"),
        when(is_token, _token_patterns()).alias("patterns"),
    )
    valid_spans = (
        match_features.repartition("doc_id")
        .withColumn("end", F.sum(col("gap") + col("length")).over(cumulative_window))
        .withColumn("start", col("end") - col("length"))
        .where("counts")
    )
    doc_window = Window.partitionBy("doc_id")
    prev_rule_end = F.max(when(~is_token, col("end"))).over(doc_window.orderBy("start"))
    next_rule_start = F.min(when(~is_token, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    is_seed = coalesce(
        (prev_rule_end > col("start")) | (next_rule_start < col("end")), lit(False)
    )
    return valid_spans.select(
        "doc_id",
        "kind",
        "start",
        "end",
        "instance",
        "patterns",
        is_seed.alias("is_seed"),
    )


def _matches(texts: DataFrame) -> DataFrame:
    """Return each regex match (``found``), its index within its ``kind`` (``place``), and the text between matches.

    Spark does not return match offsets, so they are derived from the cumulative lengths of ``before`` and ``found``.
    """
    rules = RULES | {DISCOVERED_KIND: _TOKEN_RULE}
    text = col("text")
    match_columns = {
        kind: when(
            text.contains(rule.mark), regexp_extract_all(text, lit(rule.regex), 0)
        )
        for kind, rule in rules.items()
    }
    match_structs = [
        struct(
            lit(kind).alias("kind"),
            col(kind).alias("found"),
            when(size(kind) > 0, split(text, rule.regex)).alias("before"),
        )
        for kind, rule in rules.items()
    ]
    matches_by_kind = (
        texts.where(text.rlike("[0-9_@]"))
        .withColumns(match_columns)
        .select("doc_id", inline(array(match_structs)))
    )
    zipped = arrays_zip(
        "found", "before", F.slice("before", 2, size("before")).alias("after")
    )
    matches = matches_by_kind.select(
        "doc_id", "kind", posexplode(zipped).alias("place", "match")
    )
    return matches.select("doc_id", "kind", "place", "match.*").where(
        "found IS NOT NULL"
    )


def _token_patterns() -> Column:
    """Build an array of a token's one- and two-word context patterns (null if a word is missing) and its shape."""
    context_texts = right("before", lit(_CONTEXT_CHARACTERS)), left(
        "after", lit(_CONTEXT_CHARACTERS)
    )
    words_before, words_after = (
        regexp_extract_all(lower(text), lit(r"\p{L}+"), 0) for text in context_texts
    )
    words = {
        offset: try_element_at(words_before if offset < 0 else words_after, lit(offset))
        for offset in (-2, -1, 1, 2)
    }

    def build_context(*offsets: int) -> Column:
        parts = [
            part
            for offset in offsets
            for part in (lit(" "), words[offset] if offset else lit("_"))
        ]
        return struct(concat(*parts[1:]).alias("pattern"), lit(False).alias("is_shape"))

    shape = col("found")
    for char_class, symbol in (
        ("[0-9]", "9"),
        (r"\p{Lu}+", "A"),
        (r"[\p{L}&&\P{Lu}]+", "a"),
    ):
        shape = regexp_replace(shape, char_class, symbol)
    shape_pattern = struct(shape.alias("pattern"), lit(True).alias("is_shape"))
    return array(
        build_context(-1, 0),
        build_context(-2, -1, 0),
        build_context(-1, 0, 1),
        build_context(0, 1, 2),
        shape_pattern,
    )
