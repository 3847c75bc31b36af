"""Test that data that scales with the study is not broadcast via the driver, even if each table fits the threshold."""

import pytest

from anchorline.plans.cohort import as_anchors
from anchorline.plans.matrix import build_matrix
from anchorline.plans.outcomes import outcomes_after
from anchorline.plans.stages import study_relabel
from anchorline.plans.study import ID_COLUMNS
from anchorline.quality.faults import remove_faulty_rows
from anchorline.sources.scratch import materialize
from anchorline.sources.tables import SourceFolder
from tests.executed import get_shuffles


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    return session


def count_broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def make_extubations(session, num_rows):
    time_expr = "TIMESTAMP_NTZ'2024-01-01' + id * INTERVAL 1 MINUTE AS extubate_time"
    return as_anchors(
        materialize(
            session.range(num_rows).selectExpr(
                *(f"id AS {key}" for key in ID_COLUMNS), time_expr
            ),
            "anchors",
        )
    )


@pytest.mark.parametrize("stage", [build_matrix, outcomes_after])
def test_broadcastable_anchors_are_not_rebroadcast_for_every_join(
    session, awkward, stage
):
    anchors = make_extubations(session, 20_000)
    assert not anchors.need_shuffle
    assert count_broadcasts(stage(anchors, SourceFolder(session, awkward))) == 0


def test_small_anchor_set_is_broadcast(session, awkward):
    assert (
        count_broadcasts(
            outcomes_after(
                make_extubations(session, 100), SourceFolder(session, awkward)
            )
        )
        > 0
    )


def test_relabel_does_not_broadcast_previous_labels(session, empty, tmp_path):
    assert count_broadcasts(study_relabel(session, empty, str(tmp_path))) == 0


def test_removing_many_faulty_rows_avoids_broadcast_and_full_shuffle(session):
    def make_readings(step, zero_literal):
        value_expr = f"array(NULL, DOUBLE('NaN'), DOUBLE('{zero_literal}'))[INT(id % 3)] AS value"
        return session.range(0, 200_000, step).selectExpr("id", value_expr)

    faulty_df = make_readings(20, "0.0").selectExpr(
        "*", "IF(id % 40 = 0, 'repeated', 'orphan') AS reason"
    )
    readings_df = materialize(
        make_readings(1, "-0.0").union(make_readings(40, "0.0")), "readings"
    )
    valid_df = remove_faulty_rows(readings_df, materialize(faulty_df, "faulty")).select(
        "id"
    )
    assert sorted(row.id for row in valid_df.collect()) == [
        n for n in range(200_000) if n % 40 != 20
    ]
    assert count_broadcasts(valid_df) == 0
    assert max(shuffle.rows for shuffle in get_shuffles(valid_df)) < 20_000
