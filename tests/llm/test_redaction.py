"""Test that redaction masks the given spans and preserves all other text. All addresses and numbers are synthetic."""

from anchorline.llm.personal_data import BootstrapConfig, find_personal_data
from anchorline.llm.redaction import redact
from tests.llm.corpus import documents

SPAN_SCHEMA = "doc_id long, kind string, start long, end long"


def test_masks_detected_spans_by_code_point(spark):
    texts = {
        1: "😀é ann@example.org\ufeff, 192.0.2.1",
        2: "+4111 1111 1111 1111 ok",
        3: "nothing",
        4: None,
        5: "",
    }
    docs_df = documents(spark, texts)
    redacted_df = redact(
        docs_df, find_personal_data(docs_df, BootstrapConfig(rounds=1)).spans
    )
    expected = [
        (1, "😀é [EMAIL]\ufeff, [IP]", 2),
        (2, "+[CARD] ok", 1),
        (3, "nothing", 0),
        (4, "", 0),
        (5, "", 0),
    ]
    assert sorted(redacted_df.collect()) == expected


def test_handles_overlapping_duplicate_adjacent_and_invalid_spans(spark):
    spans = [
        ("b", 0, 3),
        ("a", 0, 3),
        ("a", 0, 3),
        ("c", 0, 2),
        ("d", 2, 4),
        ("e", 4, 5),
        ("f", 7, 7),
        (None, 8, 9),
    ]
    spans = spark.createDataFrame(
        [(1, *span) for span in spans] + [(9, "a", 0, 1), (1, "a", None, 9)],
        SPAN_SCHEMA,
    )
    assert redact(documents(spark, {1: "0123456789"}), spans).collect() == [
        (1, "[A][E]56789", 2)
    ]
    assert redact(documents(spark, {}), spans).collect() == []


def test_redacts_long_text_with_many_spans(spark):
    spans_df = spark.range(200_000).selectExpr(
        "1L AS doc_id", "'ip' AS kind", "5 * id + 2 AS start", "5 * id + 5 AS end"
    )
    (row,) = redact(documents(spark, {1: "é 1.2" * 200_000}), spans_df).collect()
    assert row.n_masked == 200_000 and row.text.split("é [IP]") == [""] * 200_001
