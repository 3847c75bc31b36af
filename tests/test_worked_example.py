"""Check a small synthetic study against hand-computed values, to catch mistakes shared by the code and its SQL spec."""

from datetime import datetime, timedelta

import pytest

from anchorline.features.fluids import FLUIDS, TRANSFUSIONS
from anchorline.functions.times import DAY, HOUR
from anchorline.plans.matrix import FEATURE_SCHEMA, MATRIX_SCHEMA, NUMERIC_FEATURES
from anchorline.plans.outcomes import OUTCOME_SCHEMA
from anchorline.plans.stages import study_rebuild, get_study_tables
from anchorline.plans.study import Study
from tests.made_up import write_tables

T = datetime(2024, 1, 10, 12)
EXTUBATION, INTUBATION = 227194, 224385


def time_at(hours=0, **kwargs):
    return T + timedelta(hours=hours, **kwargs)


def procedure(patient, itemid, time, stay=None):
    ids = {
        "subject_id": patient,
        "hadm_id": 10 * patient,
        "stay_id": stay or 100 * patient,
    }
    return ids | {"itemid": itemid, "starttime": time}


def make_reading(time=time_at(-1), patient=1, **values):
    return {"subject_id": patient, "charttime": time, **values}


def event(kind, time=time_at(-1), **values):
    return {"stay_id": 100, "kind": kind, "charttime": time, **values}


def make_episode(start_hour, end_hour, stay=100, **values):
    return {
        "subject_id": 1,
        "stay_id": stay,
        "starttime": time_at(start_hour),
        "endtime": time_at(end_hour),
        **values,
    }


TABLES = {
    "admissions": [
        {"hadm_id": 10, "age": 60, "dischtime": time_at(8, days=45)},
        {"hadm_id": 20, "age": 17},
        {"hadm_id": 40, "age": 50},
        {
            "hadm_id": 50,
            "age": 18,
            "dischtime": time_at(minutes=9),
            "deathtime": time_at(minutes=-9),
        },
        {"hadm_id": 60, "age": 70},
    ],
    "icustays": [
        {"stay_id": 100, "intime": time_at(-60)},
        {"stay_id": 500, "intime": time_at(minutes=-90)},
    ],
    "procedureevents": [
        *(procedure(1, INTUBATION, time_at(hours)) for hours in (-50, 0, 36)),
        *(procedure(1, EXTUBATION, time_at(hours)) for hours in (0, 0, 96)),
        procedure(1, 999999, time_at(-1)),
        *(procedure(patient, EXTUBATION, T) for patient in (2, 3, 5, 6)),
        procedure(4, 225468, T),
        procedure(5, EXTUBATION, T, stay=501),
        procedure(5, INTUBATION, time_at(days=28)),
        procedure(6, INTUBATION, time_at(days=28, seconds=1)),
    ],
    "vital_signs": [
        make_reading(time_at(-4), heart_rate=80, resp_rate=18, mbp_ni=70),
        make_reading(heart_rate=100, resp_rate=22, mbp=90, mbp_ni=60),
        make_reading(time_at(-4, seconds=-1), heart_rate=200),
        make_reading(T, heart_rate=200),
        make_reading(cvp=10, gcs=15),
        make_reading(cvp=30, gcs=9),
        make_reading(time_at(-48), height=160),
        make_reading(time_at(1), height=200),
        make_reading(None, height=150),
        make_reading(time_at(-1), patient=5, height=170),
        make_reading(time_at(1), patient=5, height=160),
        make_reading(None, patient=6, height=190),
        make_reading(None, patient=6, height=185),
    ],
    "ventilator_setting": [
        make_reading(tidal_volume_observed=volume, peep=peep)
        for volume, peep in ((100, 5), (400, 5), (1000, 5), (1001, 9))
    ],
    "lab_results": [
        make_reading(
            panel="bg",
            specimen_pred="ART.",
            so2=96,
            fio2_chartevents=40,
            fio2=60,
            glucose=150,
            potassium=3,
        ),
        make_reading(panel="bg", specimen_pred="VEN.", so2=60),
        make_reading(panel="chemistry", potassium=4),
        make_reading(patient=5, panel="bg", specimen_pred="ART", so2=96, fio2=0),
    ],
    "stay_events": [
        *(
            event("urine_output", time_at(hours), amount=amount)
            for hours, amount in ((-24, 100), (-1, 50), (0, 999))
        ),
        *(
            event("sbt", time_at(hours), success=success)
            for hours, success in ((-30, 1), (-13, 1), (0, 1), (-2, 0))
        ),
        event("blood_products", blood_products="RBC", amount=300),
        event("blood_products", time_at(-25), blood_products="RBC", amount=200),
        event("blood_products", blood_products="Platelet", amount=50),
        event("crrt", time_at(-20), system_active=1),
    ],
    "medications": [
        make_episode(-10, 2, drug="heparin"),
        make_episode(-10, -4, drug="dopamine"),
        make_episode(-1, 9, drug="antibiotic", antibiotic="Vancomycin"),
        make_episode(
            -9, -2, stay=None, drug="antibiotic", antibiotic="vancomycin oral"
        ),
        make_episode(-9, 0, drug="antibiotic", antibiotic="Linezolid"),
    ],
    "ventilation_durations": [
        make_episode(-50, 1, ventilation_status="InvasiveVent"),
        make_episode(1, 2, ventilation_status="HighFlow"),
        make_episode(6, 18, ventilation_status="NonInvasiveVent"),
        make_episode(40 * 24, 41 * 24, ventilation_status="NonInvasiveVent"),
        make_episode(0, 6, stay=501, ventilation_status="NonInvasiveVent"),
    ],
    "sofa": [make_episode(-1, 0, sofa_24hours=7), make_episode(0, 1, sofa_24hours=9)],
    "weight_durations": [
        make_episode(-10, 0, weight=80),
        make_episode(0, 10, weight=90),
        make_episode(-5, 5, stay=600, weight=60),
        make_episode(-2, 2, stay=600, weight=61),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def collect_study_tables(spark, source, target, study=Study()):
    study_rebuild(spark, source, str(target), study)
    return {
        name: table.read().collect()
        for name, table in get_study_tables(spark, str(target)).items()
    }


@pytest.fixture(scope="module")
def stored(spark, source, tmp_path_factory):
    return collect_study_tables(spark, source, tmp_path_factory.mktemp("study"))


def assert_stay_values(study_tables, stay, **expected):
    row = next(row for row in study_tables["feature_matrix"] if row.stay_id == stay)
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_feature_matrix_has_106_features_and_121_columns(stored):
    assert list(stored["feature_matrix"][0].asDict()) == list(MATRIX_SCHEMA)
    assert (len(MATRIX_SCHEMA), len(FEATURE_SCHEMA), len(NUMERIC_FEATURES)) == (
        121,
        106,
        102,
    )


def test_cohort_excludes_minors_and_repeat_extubations_but_keeps_null_ages_and_ties(
    stored,
):
    assert len(stored["airway_events"]) == 14
    assert sorted(
        (row.stay_id, row.ext_num, row.excluded) for row in stored["extubation_cohort"]
    ) == [
        (100, 1, 0),
        (100, 2, 1),
        (200, 1, 1),
        (300, 1, 0),
        (500, 1, 0),
        (501, 1, 0),
        (600, 1, 0),
    ]


def test_reintubation_window_excludes_anchor_and_includes_horizon(stored):
    assert_stay_values(stored, 100, time_to_reintubation=1.5)
    assert_stay_values(stored, 500, time_to_reintubation=28)
    assert_stay_values(stored, 600, time_to_reintubation=None)


def test_niv_outcomes_ignore_horizon_and_aggregate_across_tied_stays(stored):
    assert_stay_values(stored, 100, time_to_niv=0.25, niv_duration=1.5)
    assert_stay_values(stored, 500, time_to_niv=0, niv_duration=0.25)


def test_durations_round_half_away_from_zero(stored):
    assert_stay_values(
        stored, 100, time_to_disch=45.3333, time_to_death=None, io_time=24
    )
    assert_stay_values(
        stored, 500, time_to_disch=0.0063, time_to_death=-0.0063, io_time=1.5
    )


def test_lookback_windows_include_start_and_exclude_anchor(stored):
    assert_stay_values(
        stored,
        100,
        heart_rate=90,
        resp_rate=20,
        mbp=80,
        gcs=9,
        urine_output=150,
        crrt_use=1,
        vent_duration=50,
    )
    assert_stay_values(
        stored,
        100,
        sbt_success_times=2,
        sbt_failure_times=1,
        sbt_24h=1,
        sbt_12h=0,
        sbt_4h=0,
    )
    assert_stay_values(stored, 100, trans_rbc=300, trans_platelet=0, trans_ffp=0)


def test_out_of_range_value_is_ignored_without_dropping_its_row(stored):
    assert_stay_values(stored, 100, cvp=10, tidal_volume=500, peep=6, rsb=40)


def test_lab_means_fall_back_to_arterial_blood_gas(stored):
    assert_stay_values(
        stored,
        100,
        so2=96,
        fio2=40,
        spo2fio2ratio=2.4,
        rox_index=0.12,
        potassium=4,
        clucose=150,
    )
    assert_stay_values(stored, 500, fio2=0, spo2fio2ratio=None)


def test_infusion_spanning_the_whole_window_is_not_counted(stored):
    assert_stay_values(
        stored,
        100,
        heparin_use=0,
        vaso_use=1,
        antibiotic_types=2,
        vancomycin=1,
        linezolid=0,
    )


def test_nearest_height_prefers_earlier_on_ties_and_ranks_null_timestamps_last(stored):
    assert_stay_values(stored, 100, height=200)
    assert_stay_values(stored, 500, height=170)
    assert_stay_values(stored, 600, height=185)


def test_interval_join_is_end_inclusive_and_returns_one_row_per_match(stored):
    assert_stay_values(stored, 100, weight=80, bmi=20, sofa_24hours=7, renal_24hours=0)
    assert sorted(
        row.weight for row in stored["feature_matrix"] if row.stay_id == 600
    ) == [60, 61]


def test_missing_data_yields_zero_counts_and_null_measurements(stored):
    exposure_cols = [
        "heparin_use",
        "antibiotic_types",
        "linezolid",
        "vancomycin",
        "crrt_use",
        "vaso_use",
    ]
    score_cols = [
        name
        for name in FEATURE_SCHEMA
        if name.startswith("sbt_") or name.endswith("_24hours")
    ]
    zero_defaults = dict.fromkeys(
        [*FLUIDS, *TRANSFUSIONS, *exposure_cols, *score_cols], 0
    )
    assert_stay_values(
        stored,
        300,
        **dict.fromkeys(FEATURE_SCHEMA | OUTCOME_SCHEMA)
        | zero_defaults
        | {"io_time": 24}
    )


def test_study_parameters_propagate_to_every_stage(spark, source, tmp_path):
    study_tables = collect_study_tables(
        spark, source, tmp_path, Study(lookback=2 * HOUR, min_age=16, horizon=29 * DAY)
    )
    assert_stay_values(study_tables, 200, age=17)
    assert {row.starttime for row in study_tables["feature_matrix"]} == {time_at(-2)}
    assert_stay_values(study_tables, 100, heart_rate=100, vaso_use=0, urine_output=150)
    assert_stay_values(study_tables, 600, time_to_reintubation=28)
