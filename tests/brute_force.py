"""Naive NumPy reference implementations of the statistics."""

import numpy as np


def roc_auc(scores, labels):
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    has_score = ~np.isnan(scores)
    signs = np.sign(
        scores[has_score & (labels == 1)][:, None] - scores[has_score & (labels == 0)]
    )
    return (signs.mean() + 1) / 2 if signs.size else None


def standardise(df, reference_df=None):
    df = df.astype(float)
    reference_df = df if reference_df is None else reference_df.astype(float)
    return (
        ((df - reference_df.mean()) / reference_df.std(ddof=0).replace(0, np.nan))
        .fillna(0)
        .to_numpy()
    )


def fit_logistic_regression(x, y):
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        beta += np.linalg.solve(
            (design.T * p * (1 - p)) @ design + penalty,
            design.T @ (y - p) - penalty @ beta,
        )
    return beta


def cox_gradient(beta, x, durations, events):
    """Return the gradient of the penalised Breslow log-likelihood. Its norm bounds the distance to the optimum."""
    gradient = -np.asarray(beta, dtype=float)
    for event_index in np.flatnonzero(events):
        at_risk = x[durations >= durations[event_index]]
        hazards = np.exp(at_risk @ beta)
        gradient += x[event_index] - hazards @ at_risk / hazards.sum()
    return gradient
