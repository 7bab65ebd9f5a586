"""Test PII spans against reference regular expressions, and test checksum validation and context scoring.

All addresses and numbers are synthetic or are the published test values for their formats.
"""

import random
import re
from hashlib import sha256

import pytest

from legwork.llm.pii import detect_pii, redact_pii
from legwork.llm.queries import personal_data, read_documents
from tests.llm.support import (
    create_documents_df,
    is_native_without_shuffle,
    sample_and_edge_case_rows,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.side_by_side

CARD_NUMBER = "4111111111111111"


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(
            pattern, text if kind != "email" or "@" in text else ""
        )
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(spans)]


def detect_pii_matches(spark, texts):
    spans = dict(detect_pii(create_documents_df(spark, enumerate(texts))).collect())
    return [
        [(span.kind, text[span.start : span.end], span.score) for span in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_high_confidence_pii_matches_reference_patterns(spark, small_tables, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"  ..-+@_(a1😀\n",
        "x@y.z",
        "10.0.0",
        "256",
        "000255",
        CARD_NUMBER,
        "+1 (555) 010-0199",
        "9" * 12,
        " order ",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ]
    rows = sample_and_edge_case_rows(small_tables) + list(
        enumerate(fuzz_texts, start=1000)
    )
    result = collect_sorted_rows(personal_data(spark, write_corpus(tmp_path, rows)))

    expected = []
    spans_by_doc = {row[0]: row[-1].split(",") for row in result}
    for doc_id, text in rows:
        spans = find_reference_spans(text or "")
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        expected.append((doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()))
        assert [
            span
            for span in spans_by_doc[doc_id]
            if span.split(":")[0] in REFERENCE_PATTERNS
        ] == spans
    assert [row[:-1] for row in result] == sort_rows(expected)


def test_ambiguous_pii_is_resolved_by_checksum_and_context(spark):
    cases = {
        "Pay DE89 3704 0044 0532 0130 00 NOW": [
            ("iban", "DE89 3704 0044 0532 0130 00", 0.9)
        ],
        "IBAN GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432", 1.0)],
        "IBAN GB82WEST12345698765431.": [],
        f"{CARD_NUMBER} 5555555555554444": [
            ("card_number", CARD_NUMBER, 0.55),
            ("card_number", "5555555555554444", 0.55),
        ],
        f"my card is {CARD_NUMBER}": [("card", CARD_NUMBER, 1.0)],
        f"order {CARD_NUMBER}": [("card", CARD_NUMBER, 0.6)],
        "card 4111111111111112": [],
        "Call (555) 010-0199 today": [("local_phone", "(555) 010-0199", 0.65)],
        "recall (555) 010-0199 today": [],
        "call" + " " * 60 + "555-010-0199": [],
        "tel +1 (555) 010-0199": [("phone", "+1 (555) 010-0199", 1.0)],
        "+1 (555) 010-0199 10.20.30.40": [
            ("phone_number", "+1 (555) 010-0199", 0.55),
            ("ip", "10.20.30.40", 0.75),
        ],
        "078-05-1120 is the SSN": [("ssn", "078-05-1120", 0.9)],
        "part 078-05-1120": [],
        "ssn 000-05-1120": [],
        "routing 123456780": [("routing_number", "123456780", 0.65)],
        "routing 123456789": [],
        "from 2001:db8::ff00:42:8329.": [("ipv6", "2001:db8::ff00:42:8329", 0.6)],
        "at 12:30:45": [],
    }
    assert dict(zip(cases, detect_pii_matches(spark, list(cases)))) == cases


def test_adversarial_input_runs_in_linear_time_without_stack_overflow(spark):
    n = 200_000
    texts = [
        "a" * n + " @",
        "1" * n,
        "1 " * n,
        "a@" + "b." * n,
        "+1" + "(" * n,
        "x@y.z " * 20_000,
        "1:" * n,
    ]
    assert list(map(len, detect_pii_matches(spark, texts))) == [
        0,
        0,
        0,
        1,
        0,
        20_000,
        0,
    ]


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        f"😀 a@b.cd\ufeff, {CARD_NUMBER}!": "😀 [EMAIL]\ufeff, [CARD]!",
        "\ufeffme@10.0.0.1 10.0.0.2": "\ufeff[EMAIL] [IP]",
        "+1 555 010 0199@b.cd.": "[PHONE].",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "nothing 12 here": "nothing 12 here",
        "": "",
        None: None,
    }
    docs_df = create_documents_df(spark, enumerate(cases))
    redacted_df = redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df.select("doc_id", "text")) == list(
        enumerate(cases.values())
    )
    assert collect_sorted_rows(detect_pii(docs_df.limit(0))) == []


def test_plan_has_no_python_udf_or_shuffle(spark, small_tables):
    assert is_native_without_shuffle(personal_data(spark, small_tables))
    assert is_native_without_shuffle(redact_pii(read_documents(spark, small_tables)))
