"""PII detection tests. All addresses, numbers and keys are synthetic or published examples."""

import hashlib
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from habitlens.llm import queries
from habitlens.llm.personal_data import (
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._-+ (\n0é😀",
    "a@b.c",
    "1.2",
    "256",
    "007",
    "+1 555",
    "4111111111111111",
    "55501",
]
MALTESE_IBAN = "MT84 MALT 0110 0001 2345 MTLC AST0 01S"


def base_spans_by_brute_force(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        if kind == "card":
            luhn_sum = sum(
                2 * d - 9 * (d > 4) if n % 2 else d for n, d in enumerate(digits)
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_spans(text) if span.base
    ] == base_spans_by_brute_force(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 SOON",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay DE89370400440532013000.", [("iban", "DE89370400440532013000")]),
        ("BE68 5390 0754 7034 2024", [("iban", "BE68 5390 0754 7034")]),
        ("BE68-5390-0754-7034 15 EUR", [("iban", "BE68-5390-0754-7034")]),
        (f"to {MALTESE_IBAN} NOW", [("iban", MALTESE_IBAN)]),
        ("pay GB83 WEST 1234 5698 7654 32", []),
        ("Visa 4111 1111 1111 1111 12 2030", [("loose_card", "4111 1111 1111 1111")]),
        ("card 4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        ("card 4111 1111 1111 1112", []),
        ("SSN:\n219-09-9999", [("ssn", "219-09-9999")]),
        ("part 219-09-9999", []),
        ("ssn 666-09-9999", []),
        ("routing 123456780", [("routing", "123456780")]),
        ("routing 123456789", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("call about order 202-555-0143", []),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        (
            'token = "0a1b2c3d4e5f60718293a4b5"',
            [("secret", "0a1b2c3d4e5f60718293a4b5")],
        ),
        ('commit = "0a1b2c3d4e5f60718293a4b5"', []),
    ],
)
def test_validates_extended_pii_types_by_checksum_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans(text)
    ] == expected


def test_context_adjusts_score_without_dropping_base_spans():
    texts = ("version 10.0.0.1", "see 10.0.0.1", "server 10.0.0.1")
    assert [span.score for text in texts for span in find_spans(text)] == [
        0.3,
        0.6,
        0.9,
    ]


def test_runs_in_linear_time_on_adversarial_input():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "a@", "1.", "+1", "=a1", "@a.a"):
        find_spans(fragment * 100_000 + " @")
    assert time.process_time() - start_time < 30


def test_personal_data_query_matches_brute_force(spark, medium_dir):
    expected = []
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        spans = base_spans_by_brute_force(doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    result = queries.personal_data(spark, medium_dir)
    assert collect_sorted_rows(result.drop("spans")) == sorted(expected)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )


def test_handles_edge_case_rows(spark):
    pii_row = (9, "😀" * 100_000 + " +4111111111111111@example.com, 10.0.0.1")
    docs = corpora.add_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, pii_row]), "spans"
    )
    spans_df = find_personal_data(docs)
    *edge_case_spans, pii_spans = [
        [span[:2] for span in row.spans] for row in spans_df.collect()
    ]
    assert edge_case_spans == [[]] * len(EDGE_CASE_ROWS)
    assert pii_spans == [("email", 100_001), ("card", 100_002), ("ip", 100_032)]
    corpora.assert_conflicting_columns_preserved(spans_df)
    masked_texts = [row.text for row in mask_personal_data(docs).collect()]
    assert masked_texts == [
        *(row[1] or "" for row in EDGE_CASE_ROWS),
        "😀" * 100_000 + " <EMAIL>, <IP>",
    ]
    assert find_personal_data(documents(spark, [])).select("spans").collect() == []
