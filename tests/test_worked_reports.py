"""Check reports on four synthetic admissions against hand-computed values.

All four are extubated at hour 0. Admission 1 is reintubated after one day, 2 dies after three days, 3 is discharged
after two days, and 4 receives non-invasive ventilation after one hour.
"""

import pytest

from anchorline.catalog import get_all_jobs
from anchorline.functions.times import HOUR
from tests.comparison import assert_rows_equal
from tests.made_up import START, write_tables

EXTUBATION = 227194
INTUBATION = 224385
TRACHEOSTOMY = 225448


def time_at(hour):
    return None if hour is None else START + hour * HOUR


def procedure(hadm_id, itemid, hour, delay=0, stay=None):
    ids = {"subject_id": hadm_id, "hadm_id": hadm_id, "stay_id": stay or hadm_id}
    return ids | {
        "itemid": itemid,
        "starttime": time_at(hour),
        "storetime": time_at(hour + delay),
    }


def make_episode(stay, start_hour, end_hour, **values):
    return {
        "stay_id": stay,
        "starttime": time_at(start_hour),
        "endtime": time_at(end_hour),
        **values,
    }


def make_reading(patient, chart_hour, store_hour, **values):
    return {
        "subject_id": patient,
        "charttime": time_at(chart_hour),
        "storetime": time_at(store_hour),
        **values,
    }


TABLES = {
    "admissions": [
        {"hadm_id": 2, "deathtime": time_at(72), "dischtime": time_at(72)},
        {"hadm_id": 3, "dischtime": time_at(48)},
    ],
    "icustays": [{"stay_id": 11, "hadm_id": 1}],
    "procedureevents": [
        *(procedure(hadm_id, EXTUBATION, 0) for hadm_id in (1, 4)),
        *(procedure(1, INTUBATION, hour) for hour in (-30, -30, -29)),
        procedure(1, INTUBATION, 24, delay=25),
        procedure(1, EXTUBATION, 60),
        procedure(1, TRACHEOSTOMY, 60),
        procedure(1, INTUBATION, 60),
        procedure(2, EXTUBATION, 0, delay=25),
        procedure(2, EXTUBATION, 1, delay=24),
        procedure(3, EXTUBATION, 0, delay=25),
        procedure(3, EXTUBATION, 1, stay=33),
        procedure(4, EXTUBATION, 0, delay=99),
    ],
    "vital_signs": [
        *(
            make_reading(patient, -1, -1, resp_rate=rate)
            for patient, rate in ((1, 30.0), (2, 20.0), (3, 10.0), (4, 20.4))
        ),
        *(
            make_reading(1, hour, store_hour)
            for hour, store_hour in ((-4, 0), (-2, 5), (-2, None), (0, 9), (-4.5, 9))
        ),
    ],
    "ventilator_setting": [
        make_reading(patient, -1, -1, tidal_volume_observed=500.0)
        for patient in (1, 2, 3, 4)
    ],
    "stay_events": [
        {
            "stay_id": 1,
            "charttime": time_at(hour),
            "kind": "urine_output",
            "amount": amount,
        }
        for hour, amount in (
            (-10, 70.0),
            (1, 100.0),
            (1, 100.0),
            (3, 120.0),
            (5, -50.0),
            (9, 30.0),
            (4, None),
        )
    ],
    "weight_durations": [
        make_episode(1, start, end, weight=weight)
        for start, end, weight in (
            (-10, 8, 50.0),
            (1, 3, 80.0),
            (1, 4, 60.0),
            (4, 6, 0.0),
        )
    ],
    "medications": [
        make_episode(1, -9, 9, subject_id=1, drug="heparin"),
        *(
            make_episode(1, start, end, subject_id=1, drug="dopamine")
            for start, end in ((-5, -3), (-3.5, -2), (-0.5, 1))
        ),
        make_episode(None, -1, None, subject_id=1, drug="antibiotic"),
        make_episode(11, -3, -1, subject_id=1, drug="vasopressin"),
        make_episode(2, -9, -4, subject_id=2, drug="heparin"),
        make_episode(3, 0, 1, subject_id=3, drug="heparin"),
    ],
    "ventilation_durations": [
        *(
            make_episode(*episode_args, ventilation_status="InvasiveVent")
            for episode_args in (
                (1, -30, 0),
                (1, 24, 48),
                (11, 36, 60),
                (11, 660, 700),
                (2, -5, 6),
                (3, 5, None),
            )
        ),
        make_episode(4, 1, 2, ventilation_status="NonInvasiveVent"),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    source = write_tables(tmp_path_factory.mktemp("reports"), TABLES)
    return lambda job_name: get_all_jobs()[job_name](spark, source).drop("subject_id")


def test_drug_exposure_overlap(run):
    expected = [
        (1, "heparin", 0, 1, 4),
        (1, "dopamine", 1, 1, 2.5),
        (1, "antibiotic", 1, 0, 0),
    ]
    expected.append((2, "heparin", 1, 1, 0))
    assert_rows_equal(run("drug_exposure_overlap").drop("stay_id"), expected)


def test_late_charting_audit(run):
    expected = [
        ("vital_signs", 4, 1, 2, 1, time_at(5)),
        ("lab_results", 0, 0, 0, 0, None),
        ("ventilator_setting", 1, 1, 0, 0, time_at(-1)),
        ("stay_events", 1, 0, 0, 1, None),
    ]
    assert_rows_equal(
        run("late_charting_audit").where("hadm_id = 1").drop("hadm_id", "stay_id"),
        expected,
    )


def test_intubation_spells(run):
    expected = [
        (1, 1, time_at(-30), 2, time_at(0), EXTUBATION, 30),
        (1, 2, time_at(24), 1, time_at(60), TRACHEOSTOMY, 36),
        (1, 3, time_at(60), 1, None, None, None),
    ]
    assert_rows_equal(run("intubation_spells"), expected)


def test_ventilator_free_days(run):
    expected = [(1, 2, 0, 26), (2, 0.25, 1, 0), (3, 0, 0, 28), (4, 0, 0, 28)]
    assert_rows_equal(run("ventilator_free_days").drop("stay_id"), expected)


def test_daily_urine_per_kg(run):
    expected = [
        (1, time_at(-10).date(), 1, 1, 70, None),
        (1, time_at(0).date(), 5, 1, 300, 200 / 50 + 120 / 60 - 50 / 50),
    ]
    assert_rows_equal(run("daily_urine_per_kg"), expected)


def test_first_outcome_incidence(run):
    outcome_days = {"reintubation": 1, "niv": 1, "discharge": 2, "death": 3}
    expected = []
    for day in range(1, 29):
        counts = {
            outcome: int(day >= first_day)
            for outcome, first_day in outcome_days.items()
        } | {"none": max(3 - day, 0)}
        expected += [
            (day, outcome, count, count / 4) for outcome, count in counts.items()
        ]
    assert_rows_equal(run("first_outcome_incidence"), expected)


def test_breathing_index_thresholds(run):
    expected = [
        (20, 2, 2, 0, 0, 1, 0, 0),
        (40, 2, 1, 0, 1, 1, 0.5, 1),
        (60, 1, 0, 1, 2, 0.5, 1, 0),
    ]
    assert_rows_equal(run("breathing_index_thresholds"), expected)


def test_cohort_late_merge(run):
    changed_df = (
        run("cohort_late_merge")
        .where("change <> 'unchanged'")
        .select("stay_id", "extubate_time", "change")
    )
    expected = [
        (2, time_at(0), "inserted"),
        (2, time_at(1), "updated"),
        (3, time_at(0), "inserted"),
        (33, time_at(1), "updated"),
    ]
    assert_rows_equal(changed_df, expected)


def test_labels_late_merge(run):
    expected = [
        (1, "updated"),
        (2, "updated"),
        (3, "inserted"),
        (33, "deleted"),
        (4, "unchanged"),
    ]
    assert_rows_equal(run("labels_late_merge").select("stay_id", "change"), expected)
