"""Check the ledger-backed secret scan against Python regex matches. All credentials are fake."""

import hashlib
import random
import re

from footfall.llm import queries
from footfall.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    find_secrets,
    redact_secrets,
)
from tests.llm import support
from tests.support import rows

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
TEXT_FRAGMENTS = [
    HEX,
    HEX[1:],
    ACCESS,
    ACCESS[:15],
    "Password",
    "api_key",
    "APIKEY",
    "ſecret",
    "token=",
    "secret",
    "=",
    " : ",
    '"',
    "short",
    "longer-than-8",
    " ",
    "\n",
    "😀é",
    "Bearer madeUp.madeUp.madeUp.madeUp",
    "eyJhbWFkZSB1cA.eyJtYWRlIHVw.bWFkZSB1cA",
    "-----BEGIN PRIVATE KEY-----\nbWFkZQ==\n-----END PRIVATE KEY-----",
]
FILE_VERSION_SCHEMA = "path string, revision int, text string"


def brute_force_secrets(text, rules=DEFAULT_RULES, whole=False):
    findings = [
        {
            "kind": rule.kind,
            "start": match.start(0 if whole else rule.group),
            "end": match.end(),
        }
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(findings, key=lambda secret: secret["start"])


def make_fuzz_documents():
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(300)
    ]
    texts += ["token=secret: swallowed-by-a-short-match", HEX, f"{HEX} " * 3_000]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (None, ACCESS),
        *support.make_edge_case_documents(),
    ]


def test_findings_match_python_regex(spark, tmp_path, as_if_large):
    documents = make_fuzz_documents()
    input_df = support.with_clashing_columns(support.table(spark, documents))
    findings_df = find_secrets(input_df, str(tmp_path / "ledger"))
    assert findings_df.columns == [*input_df.columns, "secrets"]
    assert rows(findings_df.select("doc_id", "secrets")) == rows(
        (n, brute_force_secrets(text)) for n, text in documents
    )


def test_redacts_exactly_the_secret_spans(spark, tmp_path):
    def redact(text):
        masked = {
            n
            for secret in brute_force_secrets(text)
            for n in range(secret["start"], secret["end"])
        }
        return text and "".join(
            "#" * (n - 1 not in masked) if n in masked else c
            for n, c in enumerate(text)
        )

    documents = make_fuzz_documents()
    result = redact_secrets(
        support.table(spark, documents), str(tmp_path / "ledger"), placeholder="#"
    )
    assert rows(result) == rows((n, redact(text)) for n, text in documents)


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")

    def scan(versions, rules):
        findings_df = find_secrets(
            support.table(spark, versions, FILE_VERSION_SCHEMA),
            ledger_path,
            rules,
            ["path", "revision"],
        )
        assert rows(findings_df) == rows(
            (*version, brute_force_secrets(version[2], rules)) for version in versions
        )
        return sorted(
            len(row.rules) for row in spark.read.parquet(ledger_path).collect()
        )

    history = [
        ("a.env", 1, f"token={HEX}"),
        ("a.env", 2, "removed"),
        ("copy.env", 1, f"token={HEX}"),
    ]
    assert scan(history, BASE_RULES) == [3, 3]
    assert scan(history, BASE_RULES) == [3, 3]
    stricter_rules = (*BASE_RULES[:2], Rule("hex", "[0-9a-f]{40,}"))
    assert scan([*history, ("b.env", 1, ACCESS)], stricter_rules) == [1, 1, 3, 3, 3]


def test_query_reports_secret_spans(spark, medium_dir):
    expected = []
    for doc_id, text in support.read_sample_documents(medium_dir):
        secrets = brute_force_secrets(text, BASE_RULES, whole=True)
        spans = ",".join("{kind}:{start}:{end}".format(**secret) for secret in secrets)
        counts = [spans.count(rule.kind) for rule in BASE_RULES]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[-1] for row in expected)
    assert rows(queries.secret_findings(spark, medium_dir)) == rows(expected)


def test_query_reports_full_assignment_span_and_applies_min_length_to_value(
    spark, tmp_path
):
    # These credentials are made up for the test.
    texts = [f'😀 Token = "{HEX}"', "password=1234567", f"{ACCESS} passwd:12345678"]
    support.table(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (0, 1, 0, 1, "assign:2:43,hex:11:43"),
        (1, 0, 0, 0, ""),
        (2, 1, 1, 0, "access:0:20,assign:21:36"),
    ]
    assert rows(queries.secret_findings(spark, str(tmp_path))) == rows(
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    )


def test_whole_match_flag_changes_rule_version():
    assert (
        Rule("pin", r"pin (\d+)", 1).version
        != Rule("pin", r"pin (\d+)", 1, whole=True).version
    )


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert rows(find_secrets(support.table(spark, []), str(tmp_path / "ledger"))) == []
