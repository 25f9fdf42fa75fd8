"""Test the secret-scanning DFA against Python's regular expressions. All credentials are fake."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import automaton, queries, secret_scan
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    sha256,
)

SCANNER = secret_scan.SecretScanner()
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (SECRET_ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    *"\"' :=é😀\n-K",
    "token",
    "ToKen",
    "api_key",
    "AKIA",
    "abcdef01",
    "12345678",
    " " * 300,
]


def find_reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan(*batch):
    (span_lists,) = SCANNER.scan(pa.array(batch))
    return [
        [tuple(span.values()) for span in spans] for spans in span_lists.to_pylist()
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join), min_size=1
    )
)
def test_base_spans_match_regex_reference(batch):
    assert scan(*batch) == [find_reference_spans(text) for text in batch]


def test_discarded_match_still_consumes_input():
    assert scan("token=token: abcdefgh", "token=tokens: abcdefgh") == [
        [],
        [("assign", 0, 12)],
    ]


def test_match_can_span_lanes_but_not_documents():
    padded_text = "é secret" + " " * 2000 + "=abcdef"
    assert scan(padded_text, "a" * 20, "a" * 20) == [
        [("assign", 2, len(padded_text))],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("private_key", "-----BEGIN TEST PRIVATE KEY-----\nTUFERVVQ\n"),
        ("url_login", "://nobody:made-up@"),
        ("web_token", "eyJtYWRl.eyJ1cA." + "x" * 16),
        ("bearer", "Bearer " + "x" * 20),
        ("github", "ghp_" + "x" * 36),
        ("slack", "xoxb-" + "x" * 10),
    ],
)
def test_additional_rules_detect_secrets(kind, secret):
    assert scan(f"ü {secret} .", f"ü {secret[:12]} .") == [
        [(kind, 2, 2 + len(secret))],
        [],
    ]


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    # The textbook DFA for this language has four states, plus a dead state for other bytes.
    for pattern in ("(a|b)*abb", "[ab]*(a|b)*ab{2}", "(a*b*)*abb|abb"):
        assert len(automaton.compile_matcher([pattern]).transitions) == 5


def test_parallel_lanes_match_sequential_run_when_states_never_converge():
    matcher = automaton.compile_matcher(["(aaaaaaa)+"])
    accepted = matcher.accepts[matcher.run(np.frombuffer(b"a" * 2000, np.uint8))]
    assert np.flatnonzero(accepted).tolist() == list(range(6, 2000, 7))


@pytest.mark.parametrize("pattern", ["^a", "a(?=b)", "a*", r"(a)\1", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        automaton.compile_finder([pattern])


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (20, LONG_TEXT + " passwd: hunter22")]
    result_df = secret_scan.scan_secrets(documents(spark, rows, clashing=True))
    assert sorted(
        size for (size,) in collect_rows(result_df.selectExpr("size(secrets)"))
    ) == [0] * 11 + [1]
    assert_extra_columns_preserved(result_df)
    assert secret_scan.scan_secrets(documents(spark, [])).collect() == []


def test_corpus_findings_match_reference(spark, corpus, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert_rows_equal(queries.secret_findings(spark, corpus), expected)
