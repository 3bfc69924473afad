"""Tests for suffix array construction and deduplication of repeated runs of lines."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, takewhile
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from feedsift.llm.line_dedup import LineDedupRule, deduplicate_lines
from feedsift.llm.suffix_array import compute_lcp, sort_suffixes
from feedsift.settings import BLOCK_ROWS, configured
from feedsift.sources.scratch import temporary_workspace
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, table


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    text = "mississippi aaaaaaaaaaaa missiXssippi ssissim aaaaaaam aaaaaaaamississippa"
    symbols = [
        (pos, {"high": ord(char)}) for pos, char in enumerate(text) if char != " "
    ]
    suffix_by_pos = {
        pos: "".join(takewhile(str.islower, text[pos:])) for pos, _ in symbols
    }
    sorted_suffixes = sorted(filter(None, suffix_by_pos.values()))
    with (
        temporary_workspace(spark, "suffixes") as workspace,
        configured(spark, {BLOCK_ROWS.key: "4"}),
    ):
        suffixes_df = sort_suffixes(
            table(spark, "pos bigint, symbol struct<high: bigint>", symbols), workspace
        )
        ranks = dict(suffixes_df.select("pos", "rank").collect())
        distinct_df = suffixes_df.groupBy("rank", "ranks").agg(
            F.count("*").alias("n_suffixes"), F.min("pos").alias("pos")
        )
        lcp_by_rank = dict(compute_lcp(distinct_df, suffixes_df, workspace).collect())
    assert ranks == {
        pos: sorted_suffixes.index(suffix)
        for pos, suffix in suffix_by_pos.items()
        if suffix
    }
    assert lcp_by_rank == {
        sorted_suffixes.index(pair[1]): len(commonprefix(pair))
        for pair in pairwise(sorted(set(sorted_suffixes)))
    }


@pytest.mark.parametrize(
    "rule",
    [
        pytest.param(LineDedupRule(), id="2 lines"),
        pytest.param(LineDedupRule(min_lines=4, long_line=10), id="4 lines"),
        pytest.param(LineDedupRule(many_copies=1000), id="2 lines, none common"),
        pytest.param(
            LineDedupRule(min_lines=4, long_line=10, many_copies=1000),
            id="4 lines, none common",
        ),
        pytest.param(LineDedupRule(many_copies=2), id="every repeat"),
    ],
)
def test_matches_brute_force(spark, rule):
    rng = random.Random(1)
    lines = [
        "a",
        "b",
        "c",
        "c\r",
        "",
        " ",
        "a line of middle length",
        generate_text(1, 60),
    ]
    texts = [
        "\n".join(rng.choices([*lines, f"only {i}"], k=rng.randint(1, 12)))
        for i in range(60)
    ]
    rows = [
        *make_doc_rows([*texts, texts[3], "z\n" * 9]),
        *EDGE_CASE_ROWS,
        (None, texts[5], None),
        (8, texts[8], "web"),
    ]
    with configured(spark, {BLOCK_ROWS.key: "16"}):
        result_df = deduplicate_lines(
            with_conflicting_columns(documents(spark, rows)).repartition(3), rule
        ).docs
    expected = brute_force.deduplicate_line_runs(
        rows, rule.min_lines, rule.long_line, rule.many_copies
    )
    expected_rows = Counter((row[0], expected.get(row[:2]), "extra") for row in rows)
    assert collect_multiset(result_df.select("doc_id", "text", "_key")) == expected_rows
    assert sum(before != after for (_, before), after in expected.items()) > 20
    assert "Python" not in get_physical_plan(result_df)


def test_reports_maximal_runs_and_keeps_isolated_short_duplicates(spark):
    texts = [
        "intro\nTerms\n\napply\nhere\n}",
        "other\nTerms\napply\nhere\nend\n}",
        "Terms\napply\nhere",
    ]
    result = deduplicate_lines(documents(spark, make_doc_rows(texts)), with_runs=True)
    assert sorted(
        map(tuple, result.docs.select("doc_id", "text", "removed_lines").collect())
    ) == [
        (0, texts[0], []),
        (1, "other\nend\n}", [1, 2, 3]),
        (2, "", [0, 1, 2]),
    ]
    assert collect_multiset(result.runs) == {(0, 1, 3, 3): 1}


def test_nested_and_overlapping_maximal_runs_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "ABCD",
        "ABCD",
        "ABX",
        "z" * 11,
        *(rng.choices("abc", k=rng.randint(1, 14)) for _ in range(25)),
    ]
    with configured(spark, {BLOCK_ROWS.key: "5"}):
        result = deduplicate_lines(
            documents(spark, make_doc_rows(map("\n".join, texts))),
            LineDedupRule(1),
            with_runs=True,
        )
    maximal_runs, longest_run_by_doc = Counter(), dict.fromkeys(range(len(texts)), 0)
    for run, occurrences in brute_force.find_run_occurrences(texts).items():
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (2, 3)
        ):
            maximal_runs[*occurrences[0][:2], len(run), len(occurrences)] += 1
        longest_run_by_doc |= {
            doc_id: max(longest_run_by_doc[doc_id], len(run))
            for doc_id, *_ in occurrences[1:]
        }
    assert collect_multiset(result.runs) == maximal_runs and {
        (0, 0, 4, 2),
        (0, 0, 2, 3),
    } == {run for run in maximal_runs if run[0] == 0}
    assert (
        dict(result.docs.select("doc_id", "longest_run").collect())
        == longest_run_by_doc
    )


def test_preserves_brace_only_lines(spark):
    code = "if (a) {\n}\nif (b) {\n}\nif (c) {\n}"
    assert (
        deduplicate_lines(documents(spark, make_doc_rows([code]))).docs.first().text
        == code
    )


def test_deduplicates_frequent_short_line_regardless_of_adjacent_lines(spark):
    texts = ["one\nShare this\nYes.", "Yes.\ntwo\nShare this", "Share this\nthree"]
    result = deduplicate_lines(documents(spark, make_doc_rows(texts)), with_runs=True)
    assert sorted(
        map(tuple, result.docs.select("doc_id", "text", "removed_lines").collect())
    ) == [
        (0, texts[0], []),
        (1, "Yes.\ntwo", [2]),
        (2, "three", [0]),
    ]
    assert collect_multiset(result.runs) == {(0, 1, 1, 3): 1}


def test_empty_table(spark):
    result = deduplicate_lines(documents(spark, []), with_runs=True)
    assert result.docs.collect() == result.runs.collect() == []
