"""Test jobs with no SQL specification, using brute-force references on SQL-derived cases and held-out metrics."""

import numpy as np
import pandas as pd
import pytest

from anchorline.catalog import get_all_jobs
from anchorline.concurrency import run_in_parallel
from anchorline.models.bedside import INPUT_FEATURES
from anchorline.models.propensity import balance_table, propensity_matched_cohort
from anchorline.plans.matrix import study_cases
from anchorline.plans.study import ID_COLUMNS
from anchorline.sources.schemas import SOURCE_SCHEMAS, get_measure_columns
from anchorline.specs import has_specification, build_specification
from tests import brute_force
from tests.comparison import run_sql

JOBS_WITHOUT_SPEC = {
    name: job for name, job in get_all_jobs().items() if not has_specification(name)
}
FEATURE_COLUMNS = list(INPUT_FEATURES)


def run_all(spark, source, target):
    study_cases(spark, source, str(target))

    def run_job(job):
        reads_cases = job.__module__.rpartition(".")[2] in (
            "imputation",
            "risk",
            "selection",
        )
        result_df = (
            job(spark, source, str(target)) if reads_cases else job(spark, source)
        )
        pdf = pd.DataFrame(result_df.collect(), columns=result_df.columns)
        return pdf.set_index(ID_COLUMNS).sort_index() if "stay_id" in pdf else pdf

    return dict(
        zip(
            JOBS_WITHOUT_SPEC,
            run_in_parallel(spark, run_job, JOBS_WITHOUT_SPEC.values()),
        )
    )


def query(source, sql):
    columns, rows = run_sql(source, sql)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


@pytest.fixture(scope="module")
def results(spark, large_sample, tmp_path_factory):
    return run_all(spark, large_sample, tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def cases(large_sample):
    columns_by_spec = {
        "bedside_model_inputs": ["extubate_time", *FEATURE_COLUMNS],
        "anchor_failures": ["failed"],
        "follow_up": ["duration", "event"],
        "respiratory_indices": ["rox_index"],
        "demographics": ["admission_type"],
    }
    pdfs = [
        query(large_sample, build_specification(name)).set_index(ID_COLUMNS)[columns]
        for name, columns in columns_by_spec.items()
    ]
    return pd.concat(pdfs, axis=1).sort_index()


def test_odds_model_maximises_penalised_likelihood(results, cases):
    fitted = (
        results["failure_odds_model"]
        .set_index("term")
        .loc[["intercept", *FEATURE_COLUMNS]]
    )
    expected = brute_force.fit_logistic_regression(
        brute_force.standardise(cases[FEATURE_COLUMNS]), cases.failed.to_numpy()
    )
    assert fitted.coefficient.tolist() == pytest.approx(expected, abs=1e-5)
    assert fitted.odds_ratio.tolist() == pytest.approx(np.exp(expected), rel=1e-4)


def test_streaming_risk_scores_match_odds_model(results, cases):
    features = brute_force.standardise(cases[FEATURE_COLUMNS])
    beta = brute_force.fit_logistic_regression(features, cases.failed.to_numpy())
    scores = cases.merge(
        results["stream_risk_scores"], on=[*ID_COLUMNS, "extubate_time"], how="left"
    )
    assert scores.risk.tolist() == pytest.approx(
        1 / (1 + np.exp(-beta[0] - features @ beta[1:])), abs=1e-6
    )
    assert (
        scores.missing_inputs.tolist()
        == cases[FEATURE_COLUMNS].isna().sum(axis=1).tolist()
    )


def test_hazard_model_maximises_penalised_partial_likelihood(results, cases):
    follow_up_cases = cases.dropna(subset="duration")
    beta = (
        results["reintubation_hazard_model"]
        .set_index("term")
        .coefficient[FEATURE_COLUMNS]
        .to_numpy()
    )
    features = brute_force.standardise(follow_up_cases[FEATURE_COLUMNS])
    gradient = brute_force.cox_gradient(
        beta,
        features,
        follow_up_cases.duration.to_numpy(),
        follow_up_cases.event.to_numpy(),
    )
    assert np.linalg.norm(gradient) < 1e-5


def test_phenotype_clustering_converges_and_is_deterministic(
    spark, large_sample, results, cases
):
    assignments = results["extubation_phenotypes"]
    points = brute_force.standardise(cases[FEATURE_COLUMNS])
    centroids = np.array(
        [points[assignments.phenotype == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert assignments.distance.tolist() == pytest.approx(
        distances[range(len(points)), assignments.phenotype], abs=1e-8
    )
    assert (distances.argmin(axis=1) == assignments.phenotype).mean() >= 0.995
    rerun = (
        JOBS_WITHOUT_SPEC["extubation_phenotypes"](spark, large_sample)
        .orderBy(*ID_COLUMNS)
        .collect()
    )
    assert [row.phenotype for row in rerun] == assignments.phenotype.tolist()


def test_model_selection_picks_best_auc_with_patient_grouped_folds(results, cases):
    predictions = results["model_selection"]
    folds = predictions.fold.groupby("subject_id")
    assert (folds.nunique() == 1).all() and folds.first().value_counts(
        normalize=True
    ).between(0.12, 0.28).all()
    aucs = {
        name: brute_force.roc_auc(rows.risk, rows.failed)
        for name, rows in predictions.groupby("candidate")
    }
    assert (
        len(predictions) == len(aucs) * len(cases)
        and len(aucs) >= 3
        and predictions.risk.between(0, 1).all()
    )
    assert set(predictions.candidate[predictions.chosen == 1]) == {
        max(aucs, key=aucs.get)
    }
    assert all(
        brute_force.roc_auc(cases.rsb, cases.failed) < auc < 0.9
        for auc in aucs.values()
    )


def test_compact_feature_set_has_held_out_auc_close_to_full_model(results):
    steps = results["compact_model_features"].groupby("feature_count")
    feature_sets = steps.feature.apply(set)
    assert all(len(selected) == size for size, selected in feature_sets.items())
    assert all(
        smaller < larger for smaller, larger in zip(feature_sets, feature_sets.iloc[1:])
    )
    summary = steps.first()
    (chosen_size,) = summary.index[summary.chosen == 1]
    assert (
        chosen_size <= 36
        and summary.held_out_auc[chosen_size] > summary.held_out_auc[106] - 0.03
    )


def test_bootstrap_confidence_intervals_contain_exact_auc(results, cases):
    for row in results["discrimination_bootstrap"].itertuples():
        scores = cases[row.feature].astype(float).round(6)
        assert (row.case_count, row.auc) == (
            scores.count(),
            pytest.approx(brute_force.roc_auc(scores, cases.failed)),
        )
        assert row.auc - 0.1 < row.ci_low < row.auc < row.ci_high < row.auc + 0.1


def test_approx_quantiles_are_within_rank_error_tolerance(results, large_sample):
    estimates = results["approx_measure_quantiles"]
    for table in ("vital_signs", "ventilator_setting"):
        readings = pd.read_parquet(f"{large_sample}/{table}.parquet")
        for measure in get_measure_columns(SOURCE_SCHEMAS[table]):
            values = readings[measure].dropna()
            quantiles = estimates[estimates.measure == measure].sort_values("pct")
            assert (
                quantiles.value_count.tolist() == [len(values)] * 7
                and quantiles.estimate.is_monotonic_increasing
            )
            for pct, estimate in zip(quantiles.pct, quantiles.estimate):
                assert (values == estimate).any()
                assert (
                    (values < estimate).mean() - 0.001
                    <= pct / 100
                    <= (values <= estimate).mean() + 0.001
                )


def test_approx_patient_counts_are_within_five_percent(results, large_sample):
    exact_counts = query(
        large_sample,
        f"""SELECT measure, period, count(*) AS results, count(DISTINCT subject_id) AS patients
        FROM (SELECT *, unnest([year(charttime)::VARCHAR, 'all']) AS period FROM ({build_specification("lab_values")}))
        WHERE charttime IS NOT NULL GROUP BY ALL""",
    )
    joined = exact_counts.merge(results["approx_lab_coverage"], how="outer")
    assert (joined.results == joined.result_count).all()
    assert (
        (joined.patient_estimate - joined.patients).abs()
        <= np.maximum(0.05 * joined.patients, 2)
    ).all()


def test_empty_sources_yield_no_cases_and_zero_coefficients(spark, empty, tmp_path):
    results = run_all(spark, empty, tmp_path)
    assert results.pop("reintubation_hazard_model").coefficient.tolist() == [0] * 8
    assert results.pop("discrimination_bootstrap").case_count.tolist() == [0] * 3
    results.pop("compact_model_features")
    assert all(pdf.empty for pdf in results.values())


def assert_fully_matched(matched):
    caliper = 0.2 * matched.score.std(ddof=0)
    pairs = matched.groupby("pair_id")
    assert (pairs.size() == 2).all() and (pairs.passed.sum() == 1).all()
    assert (pairs.score.max() - pairs.score.min() <= caliper).all()
    unmatched_treated, unmatched_controls = (
        matched.score[matched.pair_id.isna() & (matched.passed == group)].to_numpy()
        for group in (1, 0)
    )
    assert (np.abs(unmatched_treated[:, None] - unmatched_controls) > caliper).all()


def test_propensity_matching_is_maximal_and_deterministic(
    spark, large_sample, results, cases, tmp_path
):
    matched = results["propensity_matched_cohort"]
    features = brute_force.standardise(cases[FEATURE_COLUMNS])
    beta = brute_force.fit_logistic_regression(features, matched.passed.to_numpy())
    assert matched.score.to_numpy() == pytest.approx(
        beta[0] + features @ beta[1:], abs=1e-4
    )
    assert_fully_matched(matched)
    rerun = (
        propensity_matched_cohort(spark, large_sample, str(tmp_path))
        .toPandas()
        .set_index(ID_COLUMNS)
        .sort_index()
    )
    assert rerun.pair_id.equals(matched.pair_id)
    balance = (
        balance_table(spark, str(tmp_path))
        .read()
        .toPandas()
        .set_index(["cases", "variable"])
    )
    assert balance.passed_mean["paired", "failed"] == pytest.approx(
        matched.dropna().query("passed == 1").failed.mean()
    )


def test_backtest_has_no_lookahead_bias(results, cases, large_sample):
    point_in_time_filter = "v.subject_id = a.subject_id AND charttime >= t - INTERVAL 4 HOUR AND charttime < t AND storetime < t"
    point_in_time_features = query(
        large_sample,
        f"""SELECT *, resp_rate / volume * 1000 AS rsb FROM ({build_specification("anchors")}) a,
            (SELECT min(gcs) gcs, avg(resp_rate) resp_rate, avg(spo2) spo2 FROM vital_signs v WHERE {point_in_time_filter}),
            (SELECT avg(peep) peep,
                avg(tidal_volume_observed) FILTER (tidal_volume_observed BETWEEN 100 AND 1000) volume
             FROM ventilator_setting v WHERE {point_in_time_filter})""",
    )
    reading_columns = ["gcs", "resp_rate", "spo2", "rsb", "peep"]
    cases = cases.assign(
        **point_in_time_features.set_index(ID_COLUMNS)[reading_columns]
    )
    predictions = results["prospective_backtest"]
    assert predictions[reading_columns].to_numpy() == pytest.approx(
        cases[reading_columns].to_numpy(), nan_ok=True
    )
    for quarter, quarter_cases in cases.groupby(cases.extubate_time.dt.to_period("Q")):
        train_cases = cases[
            cases.extubate_time + pd.Timedelta(hours=48) < quarter.start_time
        ]
        expected_risks = np.nan
        if train_cases.failed.nunique() == 2:
            beta = brute_force.fit_logistic_regression(
                brute_force.standardise(train_cases[FEATURE_COLUMNS]),
                train_cases.failed.to_numpy(),
            )
            expected_risks = 1 / (
                1
                + np.exp(
                    -beta[0]
                    - brute_force.standardise(
                        quarter_cases[FEATURE_COLUMNS], train_cases[FEATURE_COLUMNS]
                    )
                    @ beta[1:]
                )
            )
        assert set(predictions.training_cases[quarter_cases.index]) == {
            len(train_cases)
        }
        assert predictions.risk[quarter_cases.index].to_numpy() == pytest.approx(
            expected_risks, abs=1e-5, nan_ok=True
        )
