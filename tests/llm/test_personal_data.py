"""Test PII rules against reference regexes, and pattern bootstrapping on identifiers that no rule matches.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import random
import re

import pytest

from anchorline.llm import frames, queries
from anchorline.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapConfig,
    find_personal_data,
)
from tests.llm.corpus import documents, generate_text


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    matches = (
        (kind, m, is_valid)
        for kind, (regex, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(regex, text or "")
    )
    spans = [
        (kind, *m.span())
        for kind, m, is_valid in matches
        if is_valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_rule_spans(result):
    return sorted(
        row[:4] for row in result.spans.collect() if row.kind != DISCOVERED_KIND
    )


def collect_discovered_values(result, texts):
    return sorted(
        texts[row.doc_id][row.start : row.end]
        for row in result.spans.collect()
        if row.kind == DISCOVERED_KIND
    )


def test_rules_match_reference_regexes(spark):
    rng = random.Random(11)
    fragments = [
        *"0123456789..  -+@_()a😀é\n",
        "255",
        "256",
        "0000",
        "1.2.",
        "4111 1111 ",
        "+49 30 ",
        "b@c.d",
        "e.f",
    ]
    texts = {doc_id: "".join(rng.choices(fragments, k=200)) for doc_id in range(400)}
    texts |= {
        400: None,
        401: "",
        402: "a@b.c_d@e.f",
        403: "1.2.3.4.5.6.7.8 00000000000001.2.3.4 99999999999.1.1.1",
    }
    result = find_personal_data(
        documents(spark, texts), BootstrapConfig(confidence=0.3, rounds=1)
    )
    expected = sorted(
        (doc_id, *span)
        for doc_id, text in texts.items()
        for span in reference_spans(text)
    )
    assert collect_rule_spans(result) == expected and {
        span[1] for span in expected
    } == set(REFERENCE_RULES)
    discovered_spans = result.spans.where(f"kind = '{DISCOVERED_KIND}'").collect()
    assert discovered_spans
    for row in discovered_spans:
        assert not any(
            start < row.end and row.start < end
            for _, start, end in reference_spans(texts[row.doc_id])
        )


def test_handles_long_runs_and_many_matches(spark):
    long_runs = [f"@ +1 {unit * 10**6}" for unit in ("7", "1-", "a", " ", "a.", "a--")]
    texts = dict(enumerate(long_runs)) | {
        10: "x@y" + ".z" * 10**6,
        11: "é 10.0.0.1 " * 50_000,
    }
    expected = [
        (10, "email", 0, len(texts[10])),
        *((11, "ip", 11 * n + 2, 11 * n + 10) for n in range(50_000)),
    ]
    assert collect_rule_spans(find_personal_data(documents(spark, texts))) == expected


@pytest.fixture(scope="module")
def planted():
    """Return texts with identifiers that take several bootstrapping rounds to find, plus those identifiers.

    The seed matches yield a context pattern for local phone numbers. Those numbers then yield a second
    context pattern that matches the handles, and a shape pattern that matches one more number.
    """
    numbers = [f"(030) 555-{n:04d}" for n in range(21)]
    handles = ["@made_up_name", "@another.one"]
    lines = [f"Call me on +1 202 555 {n:04d} today" for n in range(300)]
    lines += [f"call ME on: {number}, today" for number in numbers[:20]]
    lines += [
        f"please message {identifier} instead" for identifier in numbers[:20] + handles
    ]
    lines += [
        f"😀 thanks, {handles[0]}!",
        numbers[20],
        "call me on 17 May",
        "call me on Sunday",
    ]
    # Neither duplicates of one seed nor a few seeds among many other numbers should make a pattern reliable.
    lines += ["see part 10.0.0.1 there"] * 200 + [
        f"see part XR-{n:05d} there" for n in range(3)
    ]
    lines += [f"release 1.2.3.{n} notes" for n in range(5)] + [
        f"release 2024-01-{n:02d} notes" for n in range(30)
    ]
    return dict(enumerate(lines)), numbers, handles


@pytest.mark.parametrize("broadcast_facts", [frames.BROADCAST_FACTS, 0])
def test_patterns_discover_unseen_identifiers(
    spark, planted, monkeypatch, broadcast_facts
):
    monkeypatch.setattr(frames, "BROADCAST_FACTS", broadcast_facts)
    texts, numbers, handles = planted
    result = find_personal_data(documents(spark, texts))
    assert collect_discovered_values(result, texts) == sorted(
        [*numbers[:20], *numbers, handles[0], *handles]
    )
    patterns = {row.pattern for row in result.patterns.collect()}
    assert {"me on _", "please message _", "(999) 999-9999"} <= patterns
    assert not any("part" in pattern or "release" in pattern for pattern in patterns)


def test_single_round_expands_once_with_inclusive_threshold(spark, planted):
    texts, numbers, _ = planted
    # 300 of the first pattern's 320 instances are seeds, so its confidence is 300 / 321.
    for confidence, expected in ((0.934, sorted(2 * numbers[:20])), (0.935, [])):
        result = find_personal_data(
            documents(spark, texts), BootstrapConfig(confidence, rounds=1)
        )
        assert collect_discovered_values(result, texts) == expected


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "", 3: generate_text(random.Random(0), 100)}]
)
def test_input_without_pii_returns_no_rows(spark, texts):
    result = find_personal_data(documents(spark, texts))
    assert result.spans.collect() == result.patterns.collect() == []


def test_job_reports_every_document(spark, sample):
    texts = dict(
        queries.table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and DISCOVERED_KIND not in span
        ] == serialized_spans
        assert row.n_identifier == row.spans.count(DISCOVERED_KIND)
