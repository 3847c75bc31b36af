"""Score documents with a classifier chain (Read et al., 2009).

Each category has a logistic regression model over hashed words and word stems, plus the predicted probabilities of the
preceding categories. Training uses out-of-fold predictions for those inputs, so later models weight them by their
reliability on unseen text rather than on memorized training data.
"""

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, length, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from anchorline.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary_array,
    release_free_memory,
    split_batches,
)
from anchorline.llm.frames import (
    bounded_sample,
    clean_text,
    deduplicate_by_id,
    settle,
    prepare_texts,
)
from anchorline.llm.optimize import adam
from anchorline.llm.units import Terms

FEATURE_BITS = 24
STEM_BYTES = (5, 7)
# Minimum deviance a feature must explain to be selected: equivalent to 5, 3 or 2 standard errors, or no minimum.
PENALTIES = (25, 9, 4, 0)
SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 64 << 20

_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])
# Smoothing term added to each text's word count, so a single word can't dominate a very short text.
_PRIOR_WORDS = 50
_L2_PENALTY = 0.02
# Minimum rows per class for a single validation fold to be enough to compare two penalties.
_MIN_EVALUATION_SIZE = 100


class _Matrix(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per document."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "_Matrix":
        return _Matrix(*(column[mask] for column in self))

    def only(self, features: np.ndarray) -> "_Matrix":
        """Select the given features, which must be sorted, and reindex them from 0."""
        rows, feature_ids, values = self.where(
            _build_feature_mask(features)[self.features]
        )
        return _Matrix(rows, np.searchsorted(features, feature_ids), values)

    def times(self, weights: np.ndarray, height: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.features], height)


class CategoryModel(NamedTuple):
    """The model for one category. ``chain_weights`` holds the intercept and one weight per preceding category."""

    features: np.ndarray
    weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, matrix: _Matrix, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(
            matrix.only(self.features).times(self.weights, len(inputs))
            + inputs @ self.chain_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Fitted models and decision thresholds by category, in the order the models are applied."""

    links: dict[str, CategoryModel]
    thresholds: dict[str, float]

    def flags(self, category: str, probabilities: Column) -> Column:
        """Return whether the :meth:`probabilities` value for ``category`` is at or above its threshold."""
        return probabilities[category] >= self.thresholds[category]

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities for the full text. Null is scored as an empty string."""

        @arrow_udf(
            StructType([StructField(category, DoubleType()) for category in self.links])
        )
        def predict(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._predict(batch["text"]) for batch in batches])

        # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
        return predict.asNondeterministic()(clean_text(text))

    @functools.cached_property
    def _is_used(self) -> np.ndarray:
        return _build_feature_mask(
            np.concatenate([model.features for model in self.links.values()])
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        matrix = _extract_features(texts, self._is_used)
        inputs = np.ones((len(texts), 1))
        for model in self.links.values():
            inputs = np.column_stack([inputs, model.predict(matrix, inputs)])
        return pa.StructArray.from_arrays(list(inputs.T[1:]), list(self.links))


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    penalties: Sequence[float] = PENALTIES,
) -> ClassifierChain:
    """Fit a classifier chain on the 0/1 ``categories`` columns of ``labels``, joined to ``documents`` on ``doc_id``.

    Training uses a deterministic random sample of at most ``sample_rows`` whole documents and ``sample_bytes`` of
    features. Every feature is a candidate for selection. Cross-validation with ``folds`` folds picks each category's
    threshold and its sparsity penalty from ``penalties``; the last default penalty keeps all features.

    A null label excludes the row from that category only. A category with no positive labels gets probabilities near
    0, as does every category if the tables are empty. In both tables, rows with a null ID are dropped and duplicate
    IDs are deduplicated, keeping the greatest text or the greatest value of the last category. Other columns are
    ignored.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    matrix, targets = _in_memory(
        _sample_training_data(documents, labels, categories, sample_rows, sample_bytes)
    )
    models, thresholds = zip(
        *_fit_category_models(
            matrix, targets.reshape(-1, len(categories)), folds, penalties
        )
    )
    del matrix
    release_free_memory()
    return ClassifierChain(
        dict(zip(categories, models)), dict(zip(categories, thresholds))
    )


def classify(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return ``doc_id`` and a ``probabilities`` struct per document, cleaning input rows as in :func:`fit_chain`."""
    return prepare_texts(documents).select(
        "doc_id", chain.probabilities().alias("probabilities")
    )


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, *entries = _extract_features(batch["text"])
            entries = pack_binary_array(
                np.rec.fromarrays(entries, _ENTRY_DTYPE),
                lengths_to_offsets(np.bincount(rows, minlength=len(batch))),
            )
            yield batch.drop_columns("text").append_column("entries", entries)

    texts_df = prepare_texts(documents)
    hash_order_window = Window.orderBy(xxhash64("doc_id"), "doc_id")
    label_array = array(
        [(col(category).cast("double") > 0).cast("double") for category in categories]
    )
    labels = deduplicate_by_id(
        labels.select(col("doc_id").cast("long"), *categories), content=categories[-1]
    )
    sampled_labels_df = bounded_sample(
        labels.join(texts_df, "doc_id", "left_semi"), "doc_id", max_rows
    )
    training_df = texts_df.join(
        broadcast(sampled_labels_df.select("doc_id", label_array.alias("labels"))),
        "doc_id",
    )
    training_df = settle(
        training_df.mapInArrow(
            featurize, "doc_id long, labels array<double>, entries binary"
        ),
        "training-rows",
    )
    cumulative_sizes_df = training_df.select(
        "doc_id", F.sum(length("entries")).over(hash_order_window).alias("bytes")
    )
    within_limit_df = broadcast(cumulative_sizes_df.where(col("bytes") <= max_bytes))
    return training_df.join(within_limit_df, "doc_id", "left_semi")


def _in_memory(sample: DataFrame) -> tuple[_Matrix, np.ndarray]:
    """Collect the materialized sample's features and labels to the driver, ordered by ``doc_id``.

    Features are streamed one partition at a time into a preallocated array, so the driver holds only one copy.
    """
    sizes_df = sample.selectExpr(
        "doc_id", "labels", f"length(entries) DIV {_ENTRY_DTYPE.itemsize} AS size"
    )
    sorted_rows = sorted(sizes_df.collect(), key=lambda row: row.doc_id)
    offsets = lengths_to_offsets([row.size for row in sorted_rows])
    slices_by_id = {
        row.doc_id: slice(start, stop)
        for row, start, stop in zip(sorted_rows, offsets, offsets[1:])
    }
    entries = np.empty(offsets[-1], _ENTRY_DTYPE)
    for doc_id, vector in sample.select("doc_id", "entries").toLocalIterator():
        entries[slices_by_id[doc_id]] = np.frombuffer(vector, _ENTRY_DTYPE)
    row_indices = np.repeat(
        np.arange(len(sorted_rows), dtype=np.min_scalar_type(len(sorted_rows))),
        np.diff(offsets),
    )
    labels = np.array([row.labels for row in sorted_rows], float)
    return _Matrix(row_indices, entries["feature"], entries["value"]), labels


def _extract_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> _Matrix:
    """Return the square root of each word and stem frequency per text, limited to ``feature_mask`` if given."""
    terms = Terms(texts)
    text_indices = offsets_to_row_indices(terms.first)
    keys = []
    for feature_type, hashes in enumerate(
        [terms.hashes(), *map(terms.prefixes, STEM_BYTES)]
    ):
        features = (splitmix64(hashes, feature_type) >> (64 - FEATURE_BITS)).view(
            np.int64
        )
        mask = terms.stops - terms.starts >= (0, *STEM_BYTES)[feature_type]
        if feature_mask is not None:
            mask &= feature_mask[features]
        keys.append(text_indices[mask] << FEATURE_BITS | features[mask])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, features = np.divmod(unique_keys, 1 << FEATURE_BITS)
    return _Matrix(
        rows, features, np.sqrt(counts / (np.diff(terms.first)[rows] + _PRIOR_WORDS))
    )


def _fit_category_models(
    matrix: _Matrix, targets: np.ndarray, num_folds: int, penalties: Sequence[float]
) -> Iterator[tuple[CategoryModel, float]]:
    """Yield a fitted model and decision threshold for each column of ``targets``."""
    inputs = np.ones((len(targets), 1))
    for target in targets.T:
        # Stratify by assigning folds round-robin in label order, so a rare class is spread evenly across them.
        fold_ids = np.argsort(np.argsort(target, kind="stable")) % num_folds
        fold_masks = [fold_ids == fold for fold in range(num_folds)]
        penalty, predictions = _cross_validate(
            matrix, inputs, target, fold_masks, penalties
        )
        yield _fit_category_model(matrix, inputs, target, penalty), _best_threshold(
            predictions, target
        )
        inputs = np.column_stack([inputs, predictions])


def _cross_validate(
    matrix: _Matrix,
    inputs: np.ndarray,
    target: np.ndarray,
    fold_masks: Sequence[np.ndarray],
    penalties: Sequence[float],
) -> tuple[float, np.ndarray]:
    """Return the best penalty and the out-of-fold probabilities it produces.

    Penalties are tried in descending order until the held-out log loss stops improving. When only one fold is used
    for validation, the improvement must be at least one standard error.
    """

    @functools.cache
    def predict_held_out(penalty: float, fold: int) -> np.ndarray:
        model = _fit_category_model(
            matrix, inputs, np.where(fold_masks[fold], np.nan, target), penalty
        )
        return model.predict(matrix, inputs) * fold_masks[fold]

    def compute_log_losses(penalty: float) -> np.ndarray:
        predictions = sum(
            predict_held_out(penalty, fold) for fold in range(num_eval_folds)
        )
        return np.nan_to_num(-np.log(np.abs(1 - target - predictions) + 1e-12))[
            np.any(fold_masks[:num_eval_folds], axis=0)
        ]

    minority_count = min((target == 0).sum(), (target == 1).sum())
    num_eval_folds = (
        1
        if minority_count >= _MIN_EVALUATION_SIZE * len(fold_masks)
        else len(fold_masks)
    )
    best_penalty, *smaller_penalties = sorted(penalties, reverse=True)
    for penalty in smaller_penalties if minority_count else ():
        gains = compute_log_losses(best_penalty) - compute_log_losses(penalty)
        if gains.sum() < (
            gains.std() * len(gains) ** 0.5 if num_eval_folds == 1 else 0
        ):
            break
        best_penalty = penalty
    return best_penalty, sum(
        predict_held_out(best_penalty, fold) for fold in range(len(fold_masks))
    )


def _best_threshold(predictions: np.ndarray, target: np.ndarray) -> float:
    """Return the midpoint between adjacent scores with the fewest errors, or 0.5 if none beats flagging nothing."""
    negated_scores, score_indices = np.unique(
        -predictions[~np.isnan(target)], return_inverse=True
    )
    gains = np.cumsum(np.bincount(score_indices, 2 * target[~np.isnan(target)] - 1))[
        :-1
    ]
    if gains.max(initial=0) <= 0:
        return 0.5
    return float(-negated_scores[gains.argmax() : gains.argmax() + 2].mean())


def _fit_category_model(
    matrix: _Matrix, inputs: np.ndarray, target: np.ndarray, penalty: float
) -> CategoryModel:
    """Fit a regularized logistic regression on the rows whose target is not NaN."""
    if not (target == 1).any():
        return CategoryModel(
            np.zeros(0, np.int64), np.zeros(0), -20 * np.eye(inputs.shape[1])[0]
        )
    features, scales = _select_features(matrix, target, penalty)
    rows, feature_indices, values = matrix.only(features)
    matrix = _Matrix(rows.astype(np.intp), feature_indices, values)
    weights = np.zeros(len(features))
    chain_weights = np.zeros(inputs.shape[1])

    def compute_gradients() -> list[np.ndarray]:
        errors = np.nan_to_num(
            _sigmoid(
                matrix.times(scales * weights, len(inputs)) + inputs @ chain_weights
            )
            - target
        )
        feature_gradients = np.bincount(
            matrix.features, matrix.values * errors[matrix.rows], len(features)
        )
        return [
            scales * feature_gradients + _L2_PENALTY * weights,
            errors @ inputs + _L2_PENALTY * chain_weights,
        ]

    adam([weights, chain_weights], compute_gradients, steps=300, rate=0.5)
    return CategoryModel(features, scales * weights, chain_weights)


def _select_features(
    matrix: _Matrix, target: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return features explaining at least ``penalty`` deviance, and their log-count ratios (Wang and Manning, 2012)."""
    features_by_class = [
        matrix.features[(target == label)[matrix.rows]] for label in (0, 1)
    ]
    for feature_ids in features_by_class:
        feature_ids.sort()
    class_proportions = np.array(
        [[len(feature_ids) + 1] for feature_ids in features_by_class]
    ) / (sum(map(len, features_by_class)) + 2)
    # A feature needs this many rows in one class to reach the penalty, so a strided scan of the sorted IDs finds it.
    min_counts = np.maximum(
        penalty / (-2 * np.log(class_proportions.ravel())), 1
    ).astype(int)
    features = np.union1d(
        *(
            feature_ids[::step]
            for feature_ids, step in zip(features_by_class, min_counts)
        )
    )
    counts = np.array(
        [
            feature_ids.searchsorted(features, "right")
            - feature_ids.searchsorted(features)
            for feature_ids in features_by_class
        ]
    )
    deviance = 2 * (
        counts
        * np.log(np.maximum(counts, 1) / (class_proportions * counts.sum(axis=0)))
    ).sum(axis=0)
    negative_log_counts, positive_log_counts = np.log(
        counts[:, deviance >= penalty] / class_proportions + 1
    )
    return features[deviance >= penalty], positive_log_counts - negative_log_counts


def _build_feature_mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << FEATURE_BITS, bool)
    mask[features] = True
    return mask


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
