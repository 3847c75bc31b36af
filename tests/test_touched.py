"""Check that a batch scans only the row groups containing its IDs, even when the IDs are widely scattered."""

import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from anchorline.operators import changes
from anchorline.operators.changes import AffectedKeys
from anchorline.operators.days import compute_covering_ranges
from anchorline.sources.tables import create_small_df
from tests.executed import count_rows_read

ROW_GROUP_SIZE = 1000


def make_batch(spark, ids) -> AffectedKeys:
    return AffectedKeys(
        create_small_df(
            spark, [{"hadm_id": hadm_id} for hadm_id in ids], {"hadm_id": "bigint"}
        ),
        ["hadm_id"],
    )


@pytest.mark.parametrize("size", [10_000, 320_000])
def test_rows_read_for_scattered_ids_are_independent_of_table_size(
    spark, tmp_path, size
):
    path = str(tmp_path / "admissions.parquet")
    pq.write_table(
        pa.table({"hadm_id": range(size)}), path, row_group_size=ROW_GROUP_SIZE
    )
    ids = [3, size // 2, size - 1]
    filtered_df = make_batch(spark, ids).narrow(spark.read.parquet(path), "hadm_id")
    assert sorted(row.hadm_id for row in filtered_df.collect()) == ids
    assert count_rows_read(filtered_df, "admissions") == len(ids) * ROW_GROUP_SIZE


@pytest.mark.parametrize("listed_rows", [changes.LISTED_ROWS, 0])
@pytest.mark.parametrize(
    "ids",
    [[], [None, None], [7], [None, 5, 5, -(2**63), 2**63 - 1], range(-90, 400, 7)],
)
def test_filter_keeps_exactly_the_affected_rows(spark, monkeypatch, ids, listed_rows):
    monkeypatch.setattr(changes, "LISTED_ROWS", listed_rows)
    filtered_df = make_batch(spark, ids).narrow(
        spark.range(-100, 300).toDF("hadm_id"), "hadm_id"
    )
    assert sorted(row.hadm_id for row in filtered_df.collect()) == [
        n for n in range(-100, 300) if n in ids
    ]


@settings(deadline=None)
@given(
    st.sets(st.integers(-30, 30), min_size=1, max_size=8).map(sorted), st.integers(1, 4)
)
def test_covering_ranges_have_minimal_total_length(numbers, max_ranges):
    ranges = compute_covering_ranges(numbers, max_ranges)
    covered = {number for first, last in ranges for number in range(first, last + 1)}
    gap_combinations = itertools.combinations(
        itertools.pairwise(numbers), min(max_ranges, len(numbers)) - 1
    )
    max_skipped = max(
        sum(upper - lower - 1 for lower, upper in gaps) for gaps in gap_combinations
    )
    assert len(ranges) <= max_ranges and covered >= set(numbers)
    assert len(covered) == numbers[-1] - numbers[0] + 1 - max_skipped
