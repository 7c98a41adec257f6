"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from civiclake.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    fit_pii_model,
    redact_personal_data,
)
from civiclake.llm.pii_labelers import LABELERS
from civiclake.llm.pii_spans import find_base_spans, find_candidates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import values

REDACTIONS = {
    "\U0001f600 to jo.9@mail.example.com, from 192.0.2.7": "\U0001f600 to [EMAIL], from [IP]",
    "pay 4111 1111 1111 1111 or ring +1 (202) 555-0143.": "pay [CARD] or ring [PHONE].",
    "both 4111111111111111 5500005555555559 work": "both [CARD] [CARD] work",
    "+1 (202) 555-0143 198.51.100.200 in a row": "[PHONE] [IP] in a row",
    "write to jo [at] example [dot] org soon": "write to [EMAIL] soon",
    "call 202-555-0178 today": "call [PHONE] today",
    "the SSN is 078-05-1120": "the SSN is [NATIONAL_ID]",
    "send it to DE89 3704 0044 0532 0130 00 now": "send it to [IBAN] now",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "[SECRET]"',
    "born on 1984-02-29 in spring": "born on [BIRTH_DATE] in spring",
    "they live at 12 Maple Street now": "they live at [ADDRESS] now",
    "ask Dr. Quorvane or Jane Doe about it": "ask Dr. [NAME] or [NAME] about it",
    "host 2001:db8::8a2e:370:7334 is up": "host [IP] is up",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "the GNU General Public License, version 3.",
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234568 fixes it",
    "it has 4111111111111112 grains and 9807915762804491 more",
    "released on 2021-03-04 at 12:30:45 as 999.1.2.3",
    "near Green Valley and the Smith Foundation",
    "order 2025550178 has shipped",
]


def reference_base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        luhn_terms = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            12 <= len(luhn_terms) <= 19
            and sum(d - 9 * (d > 9) for d in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    samples = [*REDACTIONS, *NON_PII_TEXTS * 5] * 6
    texts = [
        f"{random_text(9, n)}\n{text} {random_text(4, -n).lower()}"
        for n, text in enumerate(samples)
    ]
    return fit_pii_model(
        with_conflicting_columns(
            documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS]))
        )
    )


def test_base_spans_match_reference_regexes():
    rng = random.Random(1)
    parts = [
        *"@@..--+ _%()aé٣\n",
        "1",
        "25",
        "256",
        "007",
        "4111",
        "1.2.3",
        "a@b.c",
        "+1 202 555",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(20_000)]
    expected = [
        (row, *span)
        for row, text in enumerate(texts)
        for span in reference_base_spans(text)
    ]
    assert len({kind for _, kind, *_ in expected}) == 4
    assert [
        (row, *span[:3]) for row, span in find_base_spans(pa.array(texts))
    ] == expected


def test_adversarial_inputs_take_linear_time():
    fragments = ["a", "1", "1.", "1 ", "a@", "+1", "Ab ", "a1", "1:", "-", "a.", "AB12"]
    texts = pa.array([fragment * 50_000 + " 1@" for fragment in fragments])
    start_time = time.process_time()
    list(find_base_spans(texts)), list(find_candidates(texts))
    assert time.process_time() - start_time < 10


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(2)
    reliabilities = np.linspace(0.6, 0.95, len(LABELERS))
    labels = rng.choice([-1, 1], (60_000, 1))
    shape = (len(labels), len(LABELERS))
    votes = np.where(rng.random(shape) < reliabilities, labels, -labels) * (
        rng.random(shape) < 0.5
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_reliabilities(np.zeros(len(patterns), int), patterns, counts)
    assert estimated[0] == pytest.approx(reliabilities, abs=0.02)
    assert estimated[1] == pytest.approx([labeler.prior for labeler in LABELERS])


def test_redacts_pii_and_preserves_other_text(spark, model):
    texts = [
        *REDACTIONS,
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(20_000, "clean"),
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    assert values(redacted_df, "doc_id", "text") == [
        (key, REDACTIONS.get(text, text)) for key, text in enumerate(texts)
    ]


def test_span_offsets_count_code_points_in_long_text(spark, model):
    text = "\U0001f600" * 500_000 + " 1.2.3.4@example.com call 202-555-0178"
    docs = with_conflicting_columns(
        documents(spark, [(None, text), (None, text), (1, None)])
    )
    actual = [
        [span[:4] for span in row.spans]
        for row in find_personal_data(docs, model).collect()
    ]
    spans = [("email", 1, 20, True), ("ip", 1, 8, True), ("phone", 26, 38, False)]
    expected = [
        (kind, 500_000 + start, 500_000 + end, is_base)
        for kind, start, end, is_base in spans
    ]
    assert sorted(actual) == [[], expected, expected]
    assert (
        values(redact_personal_data(docs, model), "text")[0][500_000:]
        == " [EMAIL] call [PHONE]"
    )


def test_model_fit_on_empty_input_falls_back_to_priors(spark):
    docs = documents(spark, [(1, "call 202-555-0178 about order 2025550178")])
    untrained_model = fit_pii_model(docs.limit(0))
    (redacted_text,) = values(redact_personal_data(docs, untrained_model), "text")
    assert redacted_text == "call [PHONE] about order 2025550178"
    assert find_personal_data(docs.limit(0), untrained_model).isEmpty()
