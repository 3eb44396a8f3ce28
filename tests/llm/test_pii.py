"""Test PII detection against reference regexes. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from terrace.llm import queries
from terrace.llm.label_model import estimate_reliabilities, compute_soft_labels
from terrace.llm.pii import (
    find_candidate_spans,
    find_personal_data,
    redact_personal_data,
)
from terrace.plans.inputs import read_input
from tests.llm.made_up_texts import DOCS_SCHEMA
from tests.support import assert_same_rows, get_physical_plan


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_high_confidence_spans_match_reference_regexes(frame):
    rng = random.Random(12)
    fragments = [
        *"@.-_+ (é😀\n",
        "a",
        "b.c",
        "a@b.c",
        "1",
        "0255",
        "256",
        "1.2.3.4",
        "+44 20 7946 0958",
    ]
    fragments += ["4111111111111111", "4111-1111 1111-1111", "4111111111111112"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)]
    for row in find_personal_data(frame(DOCS_SCHEMA, *enumerate(texts))).collect():
        assert [
            tuple(span[:3]) for span in row.spans if span.certain
        ] == reference_pii_spans(row.text)


def test_long_repetitive_text_avoids_overflow_and_quadratic_time(frame):
    fragments = ["1", "1 ", "1.", "a", "a-", "+1", "Aa ", "= ", "a@b.c "]
    texts = [fragment * 30_000 + "@" for fragment in fragments] + [
        "a@b" + ".c" * 30_000
    ]
    spans_df = find_personal_data(frame(DOCS_SCHEMA, *enumerate(texts)))
    counts_df = spans_df.selectExpr(
        "doc_id", "size(filter(spans, span -> span.certain))"
    )
    assert_same_rows(counts_df, enumerate([0, 0, 7500, 0, 0, 0, 0, 0, 30_000, 1]))


def test_voting_redacts_additional_pii_without_false_positives(frame):
    expected_redactions = {
        "é😀 ana@example.org, 10.0.0.1": "é😀 [EMAIL], [IP]",
        "call +1 (202) 555-0143 or 202-555-0178": "call [PHONE] or [PHONE]",
        "Dear Zed Quux, meet Maria Nobody": "Dear [NAME], meet [NAME]",
        "lives at 12 Nosuch Street now": "lives at [ADDRESS] now",
        "ssn 078-05-1120": "ssn [SSN]",
        'token = "0f1e2d3c4b5a69788796a5b4"': 'token = "[SECRET]"',
        "password=opensesame": "password=[SECRET]",
        "mail ana [at] nowhere [dot] org": "mail [EMAIL]",
        "1234567890123456 4012888888881881": "1234567890123456 [CARD]",
        "4012888888881881@example.org": "[EMAIL]",
    }
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0, on 2024-03-05",
        "order 4012888888881882 of Buy Buy Buy",
        "commit 0f1e2d3c4b5a69788796a5b4 sets width=automatic",
    ]
    cases = list(
        (expected_redactions | dict(zip(non_pii_texts, non_pii_texts))).items()
    )
    docs_df = frame(DOCS_SCHEMA, *[(i, text) for i, (text, _) in enumerate(cases)])
    assert_same_rows(
        redact_personal_data(docs_df), [(i, text) for i, (_, text) in enumerate(cases)]
    )
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(find_candidate_spans(docs_df))
    )


def test_label_model_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    y_true = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 5)) < reliabilities, y_true, -y_true)
    votes *= rng.random(votes.shape) < 0.8
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliabilities, abs=0.03)
    weighted_pred = compute_soft_labels(votes, estimated) > 0.5
    majority_pred = votes.sum(axis=1) > 0
    assert (weighted_pred == (y_true[:, 0] > 0)).mean() > (
        majority_pred == (y_true[:, 0] > 0)
    ).mean() + 0.05


def test_report_lists_all_high_confidence_spans_and_ignores_plain_prose(
    spark, sample_tables
):
    docs_df = read_input(spark, sample_tables, "documents").select("doc_id", "text")
    for row in (
        queries.personal_data(spark, sample_tables).join(docs_df, "doc_id").collect()
    ):
        spans = reference_pii_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        pii_types = [pii_type for pii_type, _, _ in spans]
        assert all(
            row[f"n_{pii_type}"] == pii_types.count(pii_type)
            for pii_type in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert ("secret" in row.spans) == bool(
            re.search("AKIA|password=|token = ", row.text)
        )
        assert re.search("[0-9]|AKIA", row.text) or not row.spans
