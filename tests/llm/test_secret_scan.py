"""All credentials in this file are fake test data."""

import random
import re

import pytest

from stationlake.llm.secret_scan import (
    GENERIC_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_dicts,
    tuples,
)

HEX_DIGITS = "0123456789abcdef"
FAKE_ACCESS_KEY = "AKIA" + "X" * 16
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def expected_spans(text):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_spans_match_reference_regex_scan(spark):
    fragments = [
        "token",
        "SECRET",
        "Api_Key",
        "=",
        ":",
        " ",
        '"',
        HEX_DIGITS,
        "abc",
        "AKIA",
        FAKE_ACCESS_KEY,
        "😀",
        "é",
        "\n",
    ]
    rng = random.Random(0)
    rows = [(1000 + i, "".join(rng.choices(fragments, k=40))) for i in range(300)]
    rows += [
        *make_edge_case_rows(),
        (2000, f"😀{HEX_DIGITS} " * 20_000),
        (2001, "token:secret:abcdefghijklmnop"),
    ]
    findings_df = find_secrets(documents(spark, rows), rules=GENERIC_RULES)
    assert_same_rows(
        tuples(findings_df, "doc_id", "spans"),
        [(r[0], expected_spans(r[1])) for r in rows],
    )
    assert not re.search("Python|InArrow|InPandas", get_physical_plan(findings_df))


def test_detects_known_secret_formats(spark):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "jwt": ".".join(["eyJ" + "X" * 9] * 3),
        "url_password": "://nobody:madeup@",
    }
    findings = tuples(
        find_secrets(documents(spark, enumerate(texts.values()))), "doc_id", "spans"
    )
    assert [spans for _, spans in findings] == [
        [{"kind": kind, "start": 0, "end": len(text)}] for kind, text in texts.items()
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_incremental_scan_covers_only_new_blobs_and_rule_versions(
    spark, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    ledger_path = str(tmp_path / "ledger")

    def scan(revisions, rules):
        history_df = create_df(
            spark, "path string, revision int, text string", revisions
        )
        findings = collect_dicts(
            find_secrets(history_df, ["path", "revision"], rules, ledger_path)
        )
        n_scans = sum(
            len(row["rule_versions"])
            for row in collect_dicts(spark.read.parquet(ledger_path))
        )
        return {
            (r["path"], r["revision"]): [s["kind"] for s in r["spans"]]
            for r in findings
        }, n_scans

    initial_revisions = [
        ("a", 1, HEX_DIGITS),
        ("a", 2, "pin 1234"),
        ("moved", 3, HEX_DIGITS),
    ]
    expected_kinds = {("a", 1): ["hex"], ("a", 2): [], ("moved", 3): ["hex"]}
    assert scan(initial_revisions, GENERIC_RULES) == (expected_kinds, 6)
    assert scan(initial_revisions, GENERIC_RULES) == (expected_kinds, 6)
    updated_rules = [*GENERIC_RULES[:2], SecretRule("pin", r"pin \d{4}")]
    expected_kinds = {
        ("a", 1): [],
        ("a", 2): ["pin"],
        ("moved", 3): [],
        ("b", 4): ["access"],
    }
    assert scan([*initial_revisions, ("b", 4, FAKE_ACCESS_KEY)], updated_rules) == (
        expected_kinds,
        6 + 2 + 3,
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text = f"😀 password={HEX_DIGITS}xyz{HEX_DIGITS}\ufeff and {FAKE_ACCESS_KEY}"
    docs = documents(spark, [*make_edge_case_rows(), (500, text), (None, HEX_DIGITS)])
    expected_rows = [
        *make_edge_case_rows(),
        (500, "😀 [REDACTED]\ufeff and [REDACTED]"),
        (None, "[REDACTED]"),
    ]
    result_df = redact_secrets(docs)
    assert result_df.columns == docs.columns
    assert tuples(result_df) == tuples(documents(spark, expected_rows))
