"""Compare distributed statistics with brute-force results on small tables spanning several partitions and batches."""

import numpy as np
import pandas as pd
import pytest

from anchorline.stats.bootstrap import bootstrap_roc_auc
from anchorline.stats.clusters import k_means
from anchorline.stats.correlation import compute_pairwise_correlations
from anchorline.stats.logistic import (
    LogisticModel,
    fit_category_terms,
    fit_numeric_terms,
)
from anchorline.stats.ranks import (
    assign_ntiles,
    compute_exact_quantiles,
    compute_roc_auc,
)
from anchorline.stats.survival import fit_cox_regression, kaplan_meier
from tests import brute_force
from tests.comparison import assert_rows_equal


@pytest.fixture
def rng():
    return np.random.default_rng(5)


@pytest.fixture
def table(spark):
    """Yield a factory that builds a DataFrame from columns, converting NaN to null."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    yield lambda **columns: spark.createDataFrame(pd.DataFrame(columns)).replace(
        float("nan"), None
    ).repartition(3)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_quantiles_are_exact_with_mixed_signs_and_ties(table, rng):
    groups = {
        "wide": rng.normal(size=101) * 1e3,
        "tied": rng.integers(-1, 2, 50) * 1.0,
        "one": np.array([7.0]),
    }
    df = table(
        g=[g for g, x in groups.items() for _ in x],
        x=np.concatenate(list(groups.values())),
    )
    probabilities = {"low": 0, "third": 1 / 3, "middle": 0.5, "high": 1}
    expected = [
        (g, len(x), *np.quantile(x, list(probabilities.values())).tolist())
        for g, x in groups.items()
    ]
    assert_rows_equal(compute_exact_quantiles(df, ["g"], "x", probabilities), expected)


def test_roc_auc_counts_ties_as_half_and_requires_both_classes(table, rng):
    y = rng.integers(0, 2, 200)
    x = np.where(rng.random(200) < 0.1, np.nan, rng.integers(-5, 5, 200))
    df = table(g=["mixed"] * 200 + ["pure"], x=[*x, 1.0], y=[*y, 1])
    expected = [("mixed", brute_force.roc_auc(x, y)), ("pure", None)]
    assert_rows_equal(compute_roc_auc(df, ["g"], "x", "y").select("g", "auc"), expected)


def test_ntiles_split_ties_by_tiebreaker(table):
    x = [0.5] * 12 + [n / 11 for n in range(11)]
    order = sorted(range(23), key=lambda n: (x[n], n))
    expected = [(n, x[n], 1 + 10 * rank // 23) for rank, n in enumerate(order)]
    assert_rows_equal(
        assign_ntiles(table(n=range(23), x=x), "x", ["n"], 10, "tenth"), expected
    )


def test_correlations_use_pairwise_complete_rows(table, rng):
    base = rng.normal(size=150)
    columns = {
        "far": 1e9 + base,
        "near": rng.normal(size=150) - base,
        "Flat": np.full(150, 0.1),
        "rare": base.copy(),
    }
    columns["far"][::3], columns["near"][::4], columns["rare"][2:] = (
        np.nan,
        np.nan,
        np.nan,
    )
    complete = ~np.isnan(columns["far"] + columns["near"])
    expected = [
        (
            "far",
            "near",
            int(complete.sum()),
            np.corrcoef(columns["far"][complete], columns["near"][complete])[0, 1],
        ),
        *(
            ("Flat", name, count, None)
            for name, count in (("far", 100), ("near", 112), ("rare", 2))
        ),
        ("far", "rare", 1, None),
        ("near", "rare", 1, None),
    ]
    assert_rows_equal(
        compute_pairwise_correlations(table(**columns), list(columns)),
        expected,
        tolerance=1e-8,
    )


def test_bootstrap_ci_matches_resampling_patients_with_replacement(table, rng):
    patients = rng.integers(0, 80, 240)
    y = (patients % 3 == 0).astype(int)
    x = np.round(y + rng.normal(size=80)[patients] + 0.3 * rng.normal(size=240))
    clusters = [np.flatnonzero(patients == patient) for patient in np.unique(patients)]
    resamples = (
        np.concatenate(
            [clusters[n] for n in rng.integers(0, len(clusters), len(clusters))]
        )
        for _ in range(5000)
    )
    low, high = np.percentile(
        [brute_force.roc_auc(x[indices], y[indices]) for indices in resamples],
        [2.5, 97.5],
    )

    df = table(g=["x"] * 240 + ["pure"], x=[*x, 0.0], y=[*y, 0], patient=[*patients, 0])
    single_class, mixed = results = sorted(
        bootstrap_roc_auc(df, "g", "x", "y", "patient").collect()
    )
    assert tuple(single_class) == ("pure", 1, None, None, None)
    assert (mixed.case_count, mixed.auc) == (
        240,
        pytest.approx(brute_force.roc_auc(x, y)),
    )
    assert (mixed.ci_low, mixed.ci_high) == pytest.approx(
        (low, high), abs=0.1 * (high - low)
    )
    assert_rows_equal(
        bootstrap_roc_auc(df.repartition(5), "g", "x", "y", "patient"), results
    )


def test_kaplan_meier_uses_exact_durations_and_can_reach_zero(table):
    df = table(
        g=[0] * 5 + [1], duration=[3, 3, 7, 10, 15, 99], event=[1, 0, 1, 0, 1, 1]
    )
    expected = [
        (0, 1, 5, 2, 2, 0.8 * 2 / 3),
        (0, 2, 1, 1, 0, 0.0),
        (0, 3, 0, 0, 0, 0.0),
    ]
    expected += [(1, period, 1, 0, 0, 1.0) for period in (1, 2, 3)]
    assert_rows_equal(
        kaplan_meier(df, ["g"], "duration", "event", 10, 3, "period"), expected
    )


def test_cox_regression_converges_with_heavy_ties_and_an_outlier(table, rng):
    x = rng.normal(size=(300, 2))
    durations = np.minimum(np.ceil(8 * rng.exponential(np.exp(-x[:, 0]))), 10).astype(
        int
    )
    events = (rng.random(300) < 0.6).astype(int)
    x[0, 1], durations[0], events[0] = 40.0, 1, 1
    df = table(a=x[:, 0], b=x[:, 1], duration=durations, event=events)
    beta = fit_cox_regression(df, ["a", "b"], "duration", "event")
    assert np.linalg.norm(brute_force.cox_gradient(beta, x, durations, events)) < 1e-5
    assert fit_cox_regression(
        df.where("event = 0"), ["a", "b"], "duration", "event"
    ).tolist() == [0, 0]


def test_logistic_model_handles_nulls_constants_and_unseen_categories(table, rng):
    x = np.where(rng.random(200) < 0.2, np.nan, rng.normal(50, 9, 200))
    y = (np.nan_to_num(x, nan=50) + rng.normal(0, 9, 200) > 55).astype(int)
    wards = np.append(rng.choice(["it's", "b"], 199), "rare")
    df = table(x=x, same=[0.1 * 3, 0.3] * 100, ward=wards, y=y)
    terms = fit_numeric_terms(df, ["x", "same"]) + fit_category_terms(df, ["ward"])
    assert [term.name for term in terms] == [
        "x",
        "same",
        "ward=b",
        "ward=it's",
        f"ward#{terms[-1].bucket}",
    ]

    model = LogisticModel.fit(df, terms, "y", ridge=1 / 200)
    indicators = {ward: wards == ward for ward in ("b", "it's", "rare")}
    features = brute_force.standardise(pd.DataFrame({"x": x, "same": 0, **indicators}))
    fitted_params = [model.intercept, *model.coefficients.values()]
    assert fitted_params == pytest.approx(
        brute_force.fit_logistic_regression(features, y), abs=1e-6
    )
    (risk,) = table(x=[np.nan], same=[9.0], ward=["new"]).selectExpr(model.risk).first()
    assert 0 < risk < 1


@pytest.mark.parametrize("points", [[0.0] * 200 + [1.0, 2.0, 1e6], [5.0, 5.0, 7.0]])
def test_k_means_assigns_one_cluster_per_distinct_point_when_k_allows(table, points):
    assignments = k_means(
        table(n=range(len(points)), x=points), ["n"], ["x"], 4, "g"
    ).collect()
    assert (
        len({(row.x, row.g) for row in assignments})
        == len({row.g for row in assignments})
        == len(set(points))
    )
    assert all(row.distance == 0 for row in assignments)
