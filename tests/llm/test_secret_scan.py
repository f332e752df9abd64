"""Test detected secret spans against a Python regex reference. All keys and passwords here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa

from crescendo.llm import queries
from crescendo.llm.randomness import (
    ENCODINGS,
    select_random_tokens,
    run_randomness_tests,
)
from crescendo.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    ordered,
    generate_text,
    table,
)

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
NON_SECRET_STRINGS = [
    "internationalisationstrategy",
    "AbstractSingletonProxyFactoryBean",
    "com/articles/2024-05-12/spring-sale",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "a1B2a1B2a1B2a1B2a1B2a1B2",
    "123456789012345678901",
    "quarterlyreport20242025",
    "-" * 40,
]


def brute_force_baseline(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_pattern_spans_have_exact_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "PASSWD",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\U0001f600",
    ]
    fragments += ["abc", "0f" * 6, "AKIA", "Q7" * 4]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "token: token : abcdefg",
        "token=abcde token=abcdef",
        "é token=abcdef " * 3000,
        "f" * 50_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, texts[1]), (2, texts[2])]
    actual = find_secrets(documents(spark, rows)).collect()
    pattern_spans = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in actual
    ]
    assert ordered(pattern_spans) == ordered(
        (doc_id, brute_force_baseline(text)) for doc_id, text in rows
    )
    assert {span.kind for row in actual for span in row.spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_detects_standalone_random_keys_and_ignores_non_secrets(spark):
    rng = random.Random(1)
    keys = [
        random_key(rng, encoding, length)
        for encoding in ENCODINGS
        for length in (22, 32, 64)
        for _ in range(20)
    ]
    non_secrets = [
        *NON_SECRET_STRINGS,
        *(
            generate_text(seed, 8).replace(" ", "").replace("é", "e")
            for seed in range(300)
        ),
    ]
    actual = find_secrets(
        documents(spark, enumerate(f"é {token} ." for token in [*keys, *non_secrets]))
    ).collect()
    random_spans = {
        row.doc_id: span
        for row in actual
        for span in row.spans
        if span.kind == "random"
    }
    assert len(random_spans) >= 0.95 * len(keys) and max(random_spans) < len(keys)
    assert all(
        (span.start, span.end) == (2, 2 + len(keys[doc_id]))
        for doc_id, span in random_spans.items()
    )


def test_each_randomness_test_detects_its_target_pattern(spark):
    rng = random.Random(2)
    tokens = {
        "p_symbols": "".join(rng.choices("aZ7", k=40)),
        "p_classes": "".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 26)),
        "p_runs": "091827qwertyzxcvmlpokjQAZWSXEDCRFVTGB",
        "p_serial": "0f1e0e1f2d" * 4,
    }
    rows = [
        *tokens.items(),
        *(("random", random_key(rng, "base62", 40)) for _ in range(2000)),
    ]
    results = run_randomness_tests(
        table(spark, rows, name=pa.string(), token=pa.string())
    ).collect()
    assert all(row[row.name] < 1e-4 for row in results if row.name != "random")
    assert (
        0.03
        < sum(row.p_value < 0.05 for row in results if row.name == "random") / 2000
        < 0.08
    )


def test_p_value_threshold_is_computed_per_length_class(spark):
    high_p_rows = [
        ("hex", length_class, 0.5) for length_class in (8, 12) for _ in range(200)
    ]
    low_p_rows = [("hex", 8, 0.004)] * 50 + [
        ("hex", 12, 0.004),
        ("hex", 12, 1e-9),
        ("hex", 9, 0.004),
    ]
    p_values_df = table(
        spark,
        high_p_rows + low_p_rows,
        encoding=pa.string(),
        length_class=pa.int32(),
        p_value=pa.float64(),
    )
    assert ordered(select_random_tokens(p_values_df, 0.01).collect()) == ordered(
        [*high_p_rows, ("hex", 12, 0.004)]
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text_with_secrets = f"\U0001f600 token = '{'0f' * 16}' and AKIA{'Q7' * 8}"
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, text_with_secrets),
            (1, text_with_secrets),
            (2, "passwd=abcdef"),
        ],
    )
    redacted_df = redact_secrets(docs_df, marker="*")
    expected_row = (1, "\U0001f600 *' and *")
    assert redacted_df.columns == docs_df.columns
    assert ordered(redacted_df.select("doc_id", "text").collect()) == ordered(
        [*make_edge_case_rows(), expected_row, expected_row, (2, "*")]
    )


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_job_pattern_span_digests_match_baseline(spark, data_dir):
    texts_by_id = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.secret_spans(spark, data_dir).collect()
    assert len(actual) == len(texts_by_id) and any(row.n_assign for row in actual)
    for row in actual:
        spans = brute_force_baseline(texts_by_id[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span[0] == pattern[0] for span in spans) for pattern in SECRET_PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
