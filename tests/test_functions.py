"""Test scalar SQL expressions against exact arithmetic in Python."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from anchorline.functions.aggregates import decompose, distinct_count
from anchorline.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    elapsed,
    micros_between,
    time_bucket,
    time_bucket_start,
)
from anchorline.functions.values import literal, log_bucket, mask_range, mentions

few = settings(max_examples=25, deadline=None, database=None, derandomize=True)
times = st.datetimes(datetime(1600, 1, 1), datetime(9999, 1, 1))
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def evaluate(spark, *expressions):
    return list(spark.sql(f"VALUES ({', '.join(expressions)})").first())


@few
@given(start=times, end=times)
@example(start=DST_GAP_TIME, end=DST_GAP_TIME + HOUR)
@example(start=DST_GAP_TIME, end=DST_GAP_TIME + 9 * MINUTE)
@example(start=DST_GAP_TIME, end=DST_GAP_TIME - 9 * MINUTE + MICROSECOND)
def test_elapsed_time_is_exact(spark, start, end):
    micros = (end - start) // MICROSECOND
    days = (Decimal(micros) / (DAY // MICROSECOND)).quantize(
        Decimal("0.0001"), ROUND_HALF_UP
    )
    bounds = literal(start), literal(end)
    assert evaluate(spark, micros_between(*bounds), elapsed(*bounds, DAY, 4)) == [
        micros,
        float(days),
    ]


@few
@given(time=times, width=st.sampled_from([DAY, 3 * DAY, HOUR, HOUR + MICROSECOND]))
@example(time=DST_GAP_TIME, width=HOUR)
def test_time_bucket_contains_timestamp(spark, time, width):
    bucket_index = (time - datetime.min) // width
    bucket_expr = time_bucket(literal(time), width)
    assert evaluate(spark, bucket_expr, time_bucket_start(bucket_expr, width)) == [
        bucket_index,
        datetime.min + bucket_index * width,
    ]


@few
@given(
    value=st.text(st.characters(codec="utf-8"))
    | st.floats(allow_nan=False)
    | st.integers(-(2**63) + 1, 2**63 - 1)
)
@example(value="it's \\' ${spark.app.name} \\u0041")
def test_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value)) == [value]


@few
@given(
    values=st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=2, max_size=20
    )
)
def test_log_bucket_is_monotonic(spark, values):
    buckets = evaluate(spark, *(log_bucket(literal(value)) for value in sorted(values)))
    assert buckets == sorted(buckets)


def test_mask_range_bounds_are_inclusive_by_default(spark):
    masks = [mask_range("5", 5, 9), mask_range("5", 5, 9, closed=False)]
    masks += [mask_range("-70", high=9), mask_range("10", 5, 9)]
    assert evaluate(spark, *masks) == [5, None, -70, None]


def test_mentions_is_case_insensitive_for_ascii_only(spark):
    texts = ["oral KETAMINE", "\N{KELVIN SIGN}etamine", "keta mine"]
    assert evaluate(
        spark, *(mentions(literal(text), "Ketamine") for text in texts)
    ) == [True, False, False]


def test_decompose_rejects_distinct_count():
    with pytest.raises(ValueError):
        decompose({"n": distinct_count("x")})
