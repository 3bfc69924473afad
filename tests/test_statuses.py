"""Tests that parsing page bodies preserves JSON number literals verbatim. The bodies are synthetic."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from feedsift.functions.statuses import parse_statuses

NUMBERS = [
    "1e400",
    "-1E-400",
    "1.10",
    "0.12345678901234567890123",
    "-0",
    "-0.0",
    "2e+3",
    "1" * 23,
    "7",
]


def parse_bodies(spark, bodies):
    pages_df = spark.createDataFrame(list(enumerate(bodies)), "page int, body string")
    return [
        row[1]
        for row in sorted(
            pages_df.select("page", parse_statuses(F.col("body"))).collect()
        )
    ]


def test_number_literals_are_preserved_verbatim(spark):
    template = '[{"id": N, "content": [N, {"a" : N}, "N"], "url": "N", "account": {"username": N\n}, "more": N}, {}]'
    for number, (status, empty_status) in zip(
        NUMBERS,
        parse_bodies(spark, [template.replace("N", number) for number in NUMBERS]),
    ):
        assert (status.id, status.url, status.account.username, status.created_at) == (
            number,
            number,
            number,
            None,
        )
        assert status.content == '[N,{"a":N},"N"]'.replace("N", number)
        assert set(empty_status) == {None}


def test_strings_are_unchanged_when_body_contains_decimal(spark):
    texts = ['"a": 1.50, [2e3]', "ends in \\", "<1 2.0> $1", "", 'x\\": 1.0,' * 50_000]
    pages = parse_bodies(
        spark, [f'[{{"content": {json.dumps(text)}, "id": 1.50}}]' for text in texts]
    )
    assert [(status.content, status.id) for (status,) in pages] == [
        (text, "1.50") for text in texts
    ]


def test_malformed_bodies_with_decimals_parse_to_null(spark):
    invalid_members = [
        '"id": 01.5',
        '"id": 1.',
        '"id": .5',
        '"id": +1.5',
        '"id": 1e',
        '"id": 1.5.5',
        '"id": 1.5 2.5',
        "1.5: 2",
    ]
    bodies = [f'[{{"url": 1.5, {member}}}]' for member in invalid_members]
    bodies += [
        '[{"id": 1.5}',
        '{"id": 1.5}',
        '[{"id": 1.5}, null]',
        '[{"id": 1.5}, 2.5]',
        '[{"id": 1.5}] 2.5',
        None,
    ]
    assert parse_bodies(spark, bodies) == [None] * len(bodies)
