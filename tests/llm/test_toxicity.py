"""Test toxicity classifier chains, measuring accuracy on held-out documents."""

import random
import tracemalloc
import weakref

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from anchorline.llm import toxicity
from anchorline.llm.queries import CATEGORIES, table, toxicity_chain
from anchorline.llm.toxicity import ClassifierChain, CategoryModel, classify, fit_chain
from tests.llm.corpus import documents, generate_text

LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def compute_rejection_rates(scored_df, chain):
    return dict(
        scored_df.groupBy("toxic")
        .agg(avg(chain.flags("toxic", scored_df.probabilities).cast("int")))
        .collect()
    )


def test_held_out_accuracy(spark, large_sample):
    docs_df = table(spark, large_sample, "documents")
    labels_df = table(spark, large_sample, "labels")
    chain = fit_chain(docs_df, labels_df.where("doc_id % 4 > 0"), CATEGORIES)
    scored_df = classify(docs_df, chain).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    rejection_rates = compute_rejection_rates(scored_df, chain)
    assert rejection_rates[1] > 0.95 and rejection_rates[0] < 0.005


def test_generalizes_from_small_training_set(spark, sample, large_sample):
    chain = toxicity_chain(spark, sample.replace("sf0.01", "sf0.001"))
    docs_df = table(spark, large_sample, "documents")
    labels_df = table(spark, large_sample, "labels")
    rejection_rates = compute_rejection_rates(
        classify(docs_df, chain).join(labels_df, "doc_id"), chain
    )
    assert rejection_rates[1] > 0.5 and rejection_rates[0] < 0.005


def test_overfit_category_gets_low_chain_weight(spark):
    """Both categories share one random label, which the first model's in-sample predictions would leak."""
    rng = random.Random(3)
    texts = {
        doc_id: " ".join(f"{rng.getrandbits(40):x}" for _ in range(30))
        for doc_id in range(400)
    }
    labels_df = spark.createDataFrame(
        [(doc_id, *[rng.randrange(2)] * 3) for doc_id in texts], LABEL_SCHEMA
    )
    chain = fit_chain(
        documents(spark, texts), labels_df, ["insult", "toxic"], penalties=[0]
    )
    assert (
        len(chain.links["insult"].features) > 10_000
        and abs(chain.links["toxic"].chain_weights[1]) < 1
    )


def test_flags_nothing_when_labels_are_independent_of_text(spark):
    rng = random.Random(9)
    docs_df = documents(spark, {doc_id: generate_text(rng, 50) for doc_id in range(90)})
    labels_df = spark.createDataFrame(
        [(doc_id, 0, 0, int(doc_id < 11)) for doc_id in range(90)], LABEL_SCHEMA
    )
    chain = fit_chain(docs_df, labels_df, ["toxic"])
    assert (
        classify(docs_df, chain)
        .where(chain.flags("toxic", col("probabilities")))
        .isEmpty()
    )


def test_flag_threshold_is_inclusive(spark):
    chain = ClassifierChain(
        {"toxic": CategoryModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(1))},
        {"toxic": 0.5},
    )
    scored_df = classify(documents(spark, {1: "any words"}), chain)
    assert scored_df.select(
        "probabilities.toxic", chain.flags("toxic", scored_df.probabilities)
    ).collect() == [(0.5, True)]


def test_later_categories_use_earlier_predictions(spark):
    rng = random.Random(8)
    texts, labels = {}, []
    for doc_id in range(1200):
        insult, threat = (int(rng.random() < 0.15) for _ in range(2))
        # Synthetic placeholders for offensive words.
        toxic_words = [
            f"{prefix}{rng.randrange(8)}"
            for prefix in ["i"] * 3 * insult + ["t"] * 3 * threat
        ]
        texts[doc_id] = " ".join([generate_text(rng, 60), *toxic_words])
        labels.append((doc_id, insult, threat, insult | threat))
    edge_case_labels = [
        (None, 1, 1, 1),
        (5000, 1, 1, 1),
        labels[0],
        (-1, None, None, None),
        (-2, 0, None, 0),
    ]
    docs_df = documents(
        spark, texts | {-1: None, -2: "", -3: generate_text(rng, 100_000)}
    )
    chain = fit_chain(
        docs_df,
        spark.createDataFrame(labels[:900] + edge_case_labels, LABEL_SCHEMA),
        ["insult", "threat", "toxic"],
    )

    rows = classify(docs_df, chain).collect()
    predicted = {
        row.doc_id: tuple(round(value) for value in row.probabilities) for row in rows
    }
    assert len(rows) == 1203 and predicted[-1] == predicted[-2] == predicted[-3] == (
        0,
        0,
        0,
    )
    assert (
        sum(predicted[doc_id] == tuple(expected) for doc_id, *expected in labels[900:])
        >= 297
    )
    assert (chain.links["toxic"].chain_weights[1:] > 1).all()


@pytest.mark.parametrize(
    "texts, labels",
    [({}, []), ({1: "a b"}, []), ({1: "a b", 2: None}, [(1, 0, None, 0)])],
)
def test_predicts_non_toxic_without_positive_labels(spark, texts, labels):
    docs_df = documents(spark, texts)
    rows = classify(
        docs_df,
        fit_chain(
            docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), ["threat", "toxic"]
        ),
    ).collect()
    assert len(rows) == len(texts) and all(
        max(row.probabilities) < 0.01 for row in rows
    )


def test_driver_holds_single_copy_of_training_features(spark):
    num_rows, features_per_row = 4_000, 1_000
    # Every feature in a row equals the low byte of the row's ID.
    entries_expr = f"unhex(repeat(rpad(lpad(hex(id % 256), 2, '0'), 16, '0'), {features_per_row})) AS entries"
    train_df = spark.range(num_rows - 1, -1, -1, 8).selectExpr(
        "id AS doc_id", "array(DOUBLE(id % 2)) AS labels", entries_expr
    )
    tracemalloc.start()
    try:
        matrix, labels = toxicity._in_memory(train_df)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        len(matrix.rows) == num_rows * features_per_row
        and (matrix.features == matrix.rows % 256).all()
    )
    assert (labels[:, 0] == np.arange(num_rows) % 2).all()
    assert peak_bytes < 1.3 * sum(column.nbytes for column in matrix)


def test_fit_releases_feature_memory(spark, monkeypatch):
    original_load = toxicity._in_memory
    feature_refs = []
    freed = []

    def load_and_track(train_df):
        matrix, labels = original_load(train_df)
        feature_refs.append(weakref.ref(matrix.features.base))
        return matrix, labels

    monkeypatch.setattr(toxicity, "_in_memory", load_and_track)
    monkeypatch.setattr(
        toxicity, "release_free_memory", lambda: freed.append(feature_refs[0]() is None)
    )
    labels_df = spark.createDataFrame([(1, 0, 0, 1), (2, 0, 0, 0)], LABEL_SCHEMA)
    fit_chain(documents(spark, {1: "a b", 2: "c d"}), labels_df, ["toxic"])
    assert freed == [True]
