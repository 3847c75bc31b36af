"""Test that source tables round-trip losslessly through text extracts and separate inputs."""

import csv
import hashlib
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from anchorline.concurrency import run_in_parallel
from anchorline.plans.cohort import build_included_anchors
from anchorline.plans.matrix import build_matrix
from anchorline.sources import separate_inputs
from anchorline.sources.formats import write_options
from anchorline.sources.lab_extract import (
    LAB_SCHEMA,
    load_lab_extract,
    read_loaded_panel,
    read_quarantined_records,
)
from anchorline.sources.tables import SourceError, SourceFolder, load_catalog_tables
from anchorline.specs import build_specification
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up import write_tables

# Synthetic comments, each covering an edge case that CSV round trips tend to corrupt.
COMMENTS = [
    None,
    "",
    " ",
    " padded ",
    '"',
    '""',
    'say "no", twice',
    "back\\slash\\",
    '\\"',
]
COMMENTS += ["two\nlines\n", "dos\r\nline", "bare\rreturn", "\n"]
COMMENTS += [
    "#hash",
    "検体 🧪",
    "n/a",
    "null",
    "\\N",
    "nul\0byte",
    "\ttab\t",
    "x" * 40_000,
]
TIME = datetime(2024, 3, 10, 2, 30, 0, 123456)


def result(panel="bg", **overrides):
    return (
        dict.fromkeys(LAB_SCHEMA)
        | {"subject_id": 1, "charttime": TIME, "panel": panel}
        | overrides
    )


def write_extract(path, records):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n").writerows(
            [LAB_SCHEMA, *records]
        )
    return str(path)


def test_text_and_numbers_round_trip_exactly(spark, tmp_path):
    rows = [
        result(comments=comment, ph=0.1 + 0.2 * i, po2=-1e-300)
        for i, comment in enumerate(COMMENTS)
    ]
    load_lab_extract(
        spark,
        write_extract(tmp_path / "labs.csv", [row.values() for row in rows]),
        str(tmp_path),
    )
    assert_rows_equal(
        read_loaded_panel(spark, str(tmp_path), "bg"),
        [row.values() for row in rows],
        tolerance=0,
    )


def test_arbitrary_panel_names_map_to_distinct_tables(spark, tmp_path):
    panels = [
        "bg",
        "BG",
        "bg\n",
        "",
        "../up",
        "é" * 300,
        hashlib.sha256(b"BG").hexdigest(),
    ]
    extract_path = write_extract(
        tmp_path / "labs.csv", [result(panel).values() for panel in panels]
    )
    report_df = load_lab_extract(spark, extract_path, str(tmp_path))
    assert_rows_equal(
        report_df.select("panel", "loaded_rows"), [(panel, 1) for panel in panels]
    )
    for panel in panels:
        assert [
            row.panel
            for row in read_loaded_panel(spark, str(tmp_path), panel).collect()
        ] == [panel]


def test_invalid_records_are_quarantined_and_reload_overwrites_previous_load(
    spark, tmp_path
):
    # Deliberately malformed records.
    invalid_rows = [
        result(charttime="n/a"),
        result(ph="high", comments="two\nlines"),
        result(subject_id=None),
    ]
    records = [list(row.values()) for row in [result(), *invalid_rows]] + [
        [*result().values(), "extra"]
    ]
    target = str(tmp_path)
    report_df = load_lab_extract(
        spark, write_extract(tmp_path / "first.csv", records), target
    )
    assert_rows_equal(report_df, [("bg", 1, 4, 1, TIME, TIME, 0, 0)])
    assert any(
        '"high"' in (row.raw_record or "")
        for row in read_quarantined_records(spark, target).collect()
    )

    load_lab_extract(
        spark,
        write_extract(tmp_path / "second.csv", [result("enzyme").values()]),
        target,
    )
    assert (
        read_quarantined_records(spark, target).count()
        == read_loaded_panel(spark, target, "bg").count()
        == 0
    )


def split_into_inputs(tables):
    inputs = {}
    for name, (source_table, columns) in (
        separate_inputs.ROW_INPUTS | separate_inputs.COLUMN_INPUTS
    ).items():
        df = tables[source_table]
        if origin_col := separate_inputs.ORIGIN_COLUMNS.get(source_table):
            df = df.where(df[origin_col] == name)
        inputs[name] = df.selectExpr(
            *(
                f"{separate_inputs.COLUMN_RENAMES.get(c, c)} AS {c}"
                for c in columns.split()
            )
        )
    return inputs


def test_37_separate_inputs_produce_same_matrix(spark, sample):
    inputs = split_into_inputs(SourceFolder(spark, sample))
    assert len(inputs) == 37
    tables = separate_inputs.combine_inputs(inputs)
    assert_matches_sql(
        build_matrix(build_included_anchors(tables), tables),
        sample,
        build_specification("feature_matrix"),
    )


def test_csv_import_preserves_text_and_timestamps(spark, tmp_path):
    orders = [
        {"subject_id": 1, "drug": "antibiotic", "antibiotic": name, "starttime": TIME}
        for name in COMMENTS
    ]
    tables = SourceFolder(
        spark, write_tables(tmp_path / "original", {"medications": orders})
    )
    inputs = split_into_inputs(tables)

    def export_csv(name):
        inputs[name].write.save(f"{tmp_path}/{name}.csv", "csv", **write_options("csv"))

    run_in_parallel(spark, export_csv, inputs)
    separate_inputs.import_separate_inputs(
        spark, str(tmp_path), f"{tmp_path}/imported", "csv"
    )
    imported_tables = SourceFolder(spark, f"{tmp_path}/imported")
    imported_tables.check()
    assert_rows_equal(imported_tables["medications"], tables["medications"])


def test_incomplete_inputs_are_rejected(spark, sample):
    inputs = split_into_inputs(SourceFolder(spark, sample))
    inputs["chemistry"] = inputs["chemistry"].drop("bun")
    del inputs["heparin"]
    with pytest.raises(
        SourceError, match="chemistry.bun is missing; input heparin is missing"
    ):
        separate_inputs.combine_inputs(inputs)


def test_loads_tables_from_catalog_and_orc(spark, sample, tmp_path):
    tables = SourceFolder(spark, sample)
    for name, df in tables.items():
        df.createOrReplaceGlobalTempView(name)
    tables["icustays"].write.orc(f"{tmp_path}/icustays.orc")
    expected_stays = [
        row.values() for row in pq.read_table(tables.location("icustays")).to_pylist()
    ]
    assert_rows_equal(
        load_catalog_tables(spark, "global_temp")["icustays"], expected_stays
    )
    assert_rows_equal(
        SourceFolder(spark, str(tmp_path), "orc")["icustays"], expected_stays
    )
