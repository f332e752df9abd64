"""Tests for HTML block parsing, CRF inference against brute-force enumeration, and extraction from unseen pages."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from crescendo.llm.crf import ChainModel, compute_posteriors
from crescendo.llm.extraction import extract_main_text, label_by_markup, train_extractor
from crescendo.llm.html_blocks import parse_page
from tests.llm.corpus import ordered, generate_text, table


def page(seed: int, tag: str) -> tuple[str, str]:
    """Return (html, main_text) for a page with its article in the given tag. The ad duplicates a paragraph."""
    paragraphs = [
        generate_text(seed * 20 + i, 8 + 9 * i) + "." for i in range(1 + seed % 6)
    ]
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    html = (
        f"<title>t</title><ul><li><a href=/>Home</a><li><a href=/b>{generate_text(seed, 2)}</a></ul>"
        f"<div class=ad>{paragraphs[0]}</div><{tag}><h1>Title {seed}</h1>{body}</{tag}>"
        f"<div id=comments><p>{generate_text(-seed, 40)}.</div><footer>&copy; {generate_text(seed, 6)}"
    )
    return html, "\n\n".join([f"Title {seed}", *paragraphs])


def pages(spark, rows):
    return table(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    ).selectExpr("*", "1 AS text")


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<p>&amp;&#233;&nbsp;&lt;i&gt;", ["a bc d", "&é <i>"]),
        ("<script>var t='</p>x';</script><style>p{}</style><!-- <p>no -->yes", ["yes"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        ("<div>a<p>b</p>c</div></span></div>d", ["a", "b", "c", "d"]),
        (
            "<svg><svg></svg><text>no</text></svg><svg/>1 < 2<![odd[ x ]]><a href='>'> ok",
            ["1 < 2 ok"],
        ),
        ("<div><button><div>no</div>no</div><p>yes", ["yes"]),
        ("<p>cut<div class='x", ["cut"]),
        (None, []),
    ],
)
def test_parses_leaf_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_posteriors_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product((0, 1), repeat=7)))
    weights = np.exp(
        paths @ scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    model = ChainModel(
        {str(i): score for i, score in enumerate(scores.tolist())}, transitions
    )
    assert (
        model.decode([[str(i), "unknown"] for i in range(7)])
        == paths[weights.argmax()].tolist()
    )
    marginals, pairs = compute_posteriors(
        scores, transitions, list(np.arange(7)[:, None])
    )
    np.testing.assert_allclose(marginals, weights @ paths / weights.sum())
    np.testing.assert_allclose(
        pairs[1, 1],
        weights @ (paths[:, :-1] * paths[:, 1:]).sum(axis=1) / weights.sum(),
    )


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark):
    labeled_df = label_by_markup(
        pages(spark, [(seed, "u", page(seed, "article")[0]) for seed in range(1, 30)])
    )
    assert ordered(labeled_df.collect()) == ordered(
        page(seed, "article") for seed in range(1, 30)
    )
    manual_labels = [
        *(page(seed, "div") for seed in range(30, 60)),
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    model = train_extractor(
        labeled_df.union(
            table(spark, manual_labels, html=pa.string(), main_text=pa.string())
        )
    )

    paragraphs = [generate_text(seed, 30) + "." for seed in range(3000)]
    large_nested_page = "<div>" * 3000 + "<article><h1>T</h1><p>" + "<p>".join(
        paragraphs
    ), "\n\n".join(["T", *paragraphs])
    cases = [
        *(page(seed, tag) for seed in range(60, 70) for tag in ("div", "article")),
        large_nested_page,
    ]
    cases += [(None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", "")]
    rows = [(i % 20 or None, None, *case) for i, case in enumerate([*cases, *cases])]
    actual = extract_main_text(pages(spark, [row[:3] for row in rows]), model).collect()
    assert ordered(actual) == ordered(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )


def test_empty_input_trains_empty_model(spark):
    empty_df = pages(spark, [])
    model = train_extractor(label_by_markup(empty_df))
    assert (
        model.decode([["tag p"]]) == [False]
        and extract_main_text(empty_df, model).collect() == []
    )
