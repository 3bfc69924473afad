"""Usage statistics for words, emoji, linked hosts and hashtags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import shift_array_right
from feedsift.functions.stance import STANCES
from feedsift.functions.text import (
    hashtags,
    letter_runs,
    link_hosts,
    split_normalized_words,
)
from feedsift.functions.topics import DEFAULT_TOPICS, TopicRules, contains_any
from feedsift.operators.emoji import EmojiNamer
from feedsift.operators.ordering import top_n_per_group
from feedsift.operators.pairs import count_cooccurrences
from feedsift.sources.scratch import materialize
from feedsift.sources.tables import TEXT_COLUMN


def _uses(df: DataFrame, items: Column, output_col: str) -> DataFrame:
    """Explode `items` into `output_col`, flagging one occurrence of each item per post with `is_first`.

    Counting the flags gives the number of posts containing an item without shuffling post IDs.
    """
    df = df.withColumn("_sorted", F.sort_array(items))
    exploded = df.select(
        "*",
        F.inline(F.arrays_zip("_sorted", shift_array_right(F.col("_sorted")))).alias(
            output_col, "_previous"
        ),
    )
    return exploded.filter(F.col(output_col).isNotNull()).withColumn(
        "is_first", ~F.col(output_col).eqNullSafe(F.col("_previous"))
    )


def _usage_aggregates() -> list[Column]:
    return [F.count("*").alias("n_uses"), F.count_if("is_first").alias("n_posts")]


def count_keyword_hits(
    posts: DataFrame, topics: TopicRules = DEFAULT_TOPICS
) -> DataFrame:
    """Count the words that match each topic keyword, to expose false positives such as 'generally' for 'rally'."""
    matching_posts = posts.select(F.lower(TEXT_COLUMN).alias("lowered")).filter(
        contains_any(F.col("lowered"), topics.keywords)
    )
    matching_words = F.filter(
        letter_runs(F.col("lowered")), lambda word: contains_any(word, topics.keywords)
    )
    counts = (
        _uses(matching_posts, matching_words, "word")
        .groupBy("word")
        .agg(*_usage_aggregates())
    )
    keyword = F.explode(
        F.filter(
            F.lit(topics.keywords), lambda candidate: F.col("word").contains(candidate)
        )
    )
    return counts.select(keyword.alias("keyword"), "*")


def get_top_words(
    refined_posts: DataFrame, group_col: str, limit: int = 20
) -> DataFrame:
    """Return the most frequent words in `final_text` per `group_col` value, with occurrence and post counts."""
    counts = (
        _uses(refined_posts, split_normalized_words(F.col("final_text")), "word")
        .groupBy(group_col, "word")
        .agg(*_usage_aggregates())
    )
    ranked = top_n_per_group(
        counts, [group_col], [F.desc("n_uses"), F.asc("word")], limit, "place"
    )
    return ranked.select(group_col, "place", "word", "n_uses", "n_posts")


def _exact_ratio_sort_keys(numerator: str, denominator: str) -> list[Column]:
    """Build descending sort keys for a ratio of positive counts, using long division to 36 decimal places."""
    sort_keys = []
    remainder = f"cast({numerator} as decimal(19, 0))"
    for _ in range(3):
        sort_keys.append(F.expr(f"({remainder}) div ({denominator})").desc())
        remainder = (
            f"cast(({remainder}) % ({denominator}) as decimal(18, 0)) * {10**18}"
        )
    return sort_keys


def rank_stance_keywords(refined_posts: DataFrame, limit: int = 20) -> DataFrame:
    """Rank the words in `final_text` that best distinguish each stance from the other two.

    `ratio` is a word's relative frequency within the stance divided by its relative frequency in the
    other stances, both with add-one (Laplace) smoothing.
    """
    label = F.col("stance_category")
    counts = materialize(
        refined_posts.filter(label.isin(*STANCES))
        .select(
            label, F.explode(split_normalized_words(F.col("final_text"))).alias("word")
        )
        .groupBy("word")
        .agg(
            F.array(*(F.count_if(label == stance) for stance in STANCES)).alias("uses"),
            F.count("*").alias("total"),
        )
    )
    vocab_size, *totals = counts.agg(
        F.count("*"),
        *(F.zeroifnull(F.sum(F.col("uses")[i])) for i in range(len(STANCES))),
    ).first()
    counts_by_stance = (
        counts.select("word", "total", F.posexplode("uses").alias("stance_no", "n_in"))
        .filter(F.col("n_in") > 0)
        .withColumn("n_out", F.col("total") - F.col("n_in"))
    )
    ranked = top_n_per_group(
        counts_by_stance,
        ["stance_no"],
        [*_exact_ratio_sort_keys("n_in + 1", "n_out + 1"), F.asc("word")],
        limit,
        "place",
    )
    stance_total = F.lit([float(total) for total in totals])[F.col("stance_no")]
    ratio = ((F.col("n_in") + 1) / (stance_total + vocab_size)) / (
        (F.col("n_out") + 1) / (sum(totals) - stance_total + vocab_size)
    )
    stance = F.lit(list(STANCES))[F.col("stance_no")]
    return ranked.select(
        stance.alias("stance_category"),
        "place",
        "word",
        "n_in",
        "n_out",
        ratio.alias("ratio"),
    )


def count_emoji_usage(
    posts: DataFrame, group_col: str, emoji_namer: EmojiNamer
) -> DataFrame:
    """Count occurrences and posts, grouped by emoji `name` and `group_col`."""
    occurrences = _uses(
        emoji_namer.with_names(posts, TEXT_COLUMN, "_names"), F.col("_names"), "name"
    )
    return occurrences.groupBy("name", group_col).agg(*_usage_aggregates())


def count_linked_hosts(posts: DataFrame, group_col: str) -> DataFrame:
    """Count links, posts and distinct authors, grouped by linked `host` and `group_col`."""
    links = _uses(posts, link_hosts(F.col(TEXT_COLUMN)), "host")
    counts = links.groupBy("host", group_col).agg(
        *_usage_aggregates(), F.count_distinct("username").alias("n_authors")
    )
    return counts.withColumnRenamed("n_uses", "n_links")


def compute_hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Count hashtag pairs that co-occur in a post. `lift` is the observed count over the count expected by chance."""
    pairs = count_cooccurrences(posts, hashtags(F.col(TEXT_COLUMN))).withColumnsRenamed(
        {"a": "tag_a", "b": "tag_b"}
    )
    return pairs.withColumn(
        "lift",
        F.col("n_both")
        * float(posts.count())
        / (F.col("n_a").cast("double") * F.col("n_b")),
    )
