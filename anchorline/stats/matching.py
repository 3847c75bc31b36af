"""One-to-one caliper matching of treated and untreated cases by score, until no further match is possible.

Scores are split into buckets one caliper wide. Any two cases in a bucket are within the caliper, so both groups are
ordered pseudo-randomly and matched by row number, which leaves unmatched cases from at most one group. Those can only
match cases in an adjacent bucket, and are matched in order of distance from the shared boundary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from anchorline.functions.values import literal, alias_expressions
from anchorline.operators.events import union_by_name
from anchorline.sources.scratch import materialize
from anchorline.stats.ranks import add_row_numbers


def match_within_caliper(
    df: DataFrame,
    id_cols: Sequence[str],
    treated_col: str,
    score_col: str,
    caliper: float,
) -> DataFrame:
    """Return the ``id_cols`` and ``pair_id`` of each matched case. ``id_cols`` must form a unique numeric key."""
    bucket_expr = f"floor({score_col} / {literal(caliper)})" if caliper else "0L"
    exprs = {
        "treated": treated_col,
        "score": score_col,
        "cell": bucket_expr,
        "draw": f"pmod(xxhash64({', '.join(id_cols)}), 1 << 30)",
    }
    bucketed_df = df.selectExpr(*id_cols, *alias_expressions(exprs))
    numbered_df = add_row_numbers(bucketed_df, [], "draw", id_cols).withColumnRenamed(
        "place", "case_num"
    )
    unmatched_df = numbered_df = materialize(numbered_df, "cases")

    # Each pass defines a blocking key ("meeting"), the two sides to match ("side") and a sort key ("turn").
    passes = [{"meeting": "cell", "side": "treated", "turn": "case_num"}]
    for bucket in ("cell", "(cell + 1)"):
        side = f"pmod({bucket}, 2)"
        passes.append(
            {
                "meeting": f"{bucket} - {side}",
                "side": side,
                "turn": f"IF({side} = 1, score, -score)",
            }
        )
    matched_dfs = []
    for pass_exprs in passes:
        candidates_df = unmatched_df.selectExpr(
            "case_num", "treated", "score", *alias_expressions(pass_exprs)
        )
        matched_dfs.append(
            _match_sorted_cases(materialize(candidates_df, "queues"), caliper)
        )
        unmatched_df = unmatched_df.join(matched_dfs[-1], "case_num", "left_anti")
    return numbered_df.join(union_by_name(matched_dfs), "case_num").select(
        *id_cols, "pair_id"
    )


def _match_sorted_cases(candidates_df: DataFrame, caliper: float) -> DataFrame:
    ranked_df = add_row_numbers(
        candidates_df, ["meeting", "side"], "turn", ["case_num"]
    )
    pairs_df = ranked_df.groupBy("meeting", "place").agg(
        expr(
            f"count(*) = 2 AND sum(treated) = 1 AND max(score) - min(score) <= {literal(caliper)} AS fits"
        ),
        expr("array(min(case_num), max(case_num)) AS members"),
    )
    matched_df = pairs_df.where("fits").selectExpr(
        "explode(members) AS case_num", "members[0] AS pair_id"
    )
    return materialize(matched_df, "pairs")
