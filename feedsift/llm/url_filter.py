"""Allow or block web pages by URL rule, falling back to host reputation when no rule matches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.llm.host_graph import ascii_lower, extract_host_links, propagate_trust
from feedsift.operators.joins import LookupTable
from feedsift.operators.lexicon import Lexicon
from feedsift.sources.scratch import materialize_with_metrics, temporary_workspace

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate a gambling, pharmacy or adult site when they appear in a hostname.
SPAM_WORDS = tuple(
    "bets betting casino escort jackpot pills poker porn slots viagra xxx".split()
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for host reputation scoring; see `host_graph.propagate_trust`.

    A host is blocked if its distrust exceeds its trust by more than `margin`.

    A host is a blocked seed if the rules block most of its pages, or if its name contains one of the
    `spam_words` as a whole word. Otherwise it is a trusted seed if the rules allow more of its pages
    than they block.
    """

    damping: float = 0.85
    iterations: int = 20
    margin: float = 0.001
    spam_words: tuple[str, ...] = SPAM_WORDS

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError("The damping must be at least 0 and below 1.")


@dataclass(frozen=True)
class UrlVerdicts:
    """Page-level and host-level results of `classify_urls`.

    `pages` has `page_id`, `host`, `path`, the matched `rule` if any, `verdict`, `trust` and `distrust`.

    `hosts` has the `trust`, `distrust` and `verdict` of every `host` reachable from a seed, crawled or not.
    """

    pages: DataFrame
    hosts: DataFrame


def _extract_host_and_path(
    pages: DataFrame, url: str, *extra_cols: Column
) -> DataFrame:
    url_string = F.coalesce(named(url).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url_string, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return pages.select(
        *extra_cols, ascii_lower(host).alias("host"), path.alias("path")
    )


def _with_matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule as `rule` and its verdict as `ruling`.

    Each page first looks up its host suffixes to get the path lengths of their rules, then looks up
    only the path prefixes of those lengths. The cost per page therefore does not grow with the number of rules.
    """
    rules_df = rules.dropna(subset=["host", "verdict"]).fillna({"path": ""})
    rules_df = rules_df.withColumn("host", ascii_lower(F.col("host")))
    is_invalid = (
        ~F.col("verdict").isin(ALLOW, BLOCK)
        | F.col("host").contains("/")
        | F.col("path").rlike(r"\A[^/]")
    )
    rules_df, max_host_labels, n_invalid = materialize_with_metrics(
        rules_df, F.max(F.size(F.split("host", r"\."))), F.count_if(is_invalid)
    )
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules are not a host, a path from '/' on, and '{ALLOW}' or '{BLOCK}'."
        )
    path_lengths_df = rules_df.groupBy(F.col("host").alias("key")).agg(
        F.collect_set(F.length("path")).alias("value")
    )
    verdicts_df = rules_df.groupBy(F.concat("host", "path").alias("key")).agg(
        F.max("verdict").alias("value")
    )

    def build_candidate_rules(host_suffix: Column, path_lengths: Column) -> Column:
        return F.transform(
            path_lengths, lambda length: F.concat(host_suffix, F.left("path", length))
        )

    def build_ranked_match(rule: Column, verdict: Column) -> Column:
        return F.struct(F.length(rule), verdict.alias("ruling"), rule.alias("rule"))

    def get_host_suffix(n_labels: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)

    host_suffixes = F.transform(
        F.sequence(F.lit(1), F.lit(max(max_host_labels, 1))), get_host_suffix
    )
    pages = Lexicon(path_lengths_df).map(
        pages, "fits", host_suffixes, build_candidate_rules
    )
    pages = Lexicon(verdicts_df).map(
        pages, "fits", F.flatten(F.array_compact("fits")), build_ranked_match
    )
    best_match = F.array_max(
        F.filter("fits", lambda candidate: candidate["ruling"].isNotNull())
    )
    return (
        pages.withColumn("fits", best_match)
        .select("*", "fits.rule", "fits.ruling")
        .drop("fits")
    )


def _build_seed_hosts(
    pages_df: DataFrame,
    links_df: DataFrame,
    spam_words: tuple[str, ...],
    seeds: DataFrame | None,
) -> DataFrame:
    hosts_df = pages_df.select(
        "host",
        "ruling",
        F.lit(True).alias("is_page"),
        F.lit(None).cast("boolean").alias("listed"),
    )
    hosts_df = hosts_df.unionByName(
        links_df.select(F.col("target").alias("host")), allowMissingColumns=True
    )
    if seeds is not None:
        overrides_df = seeds.select(
            ascii_lower(F.col("host")).alias("host"),
            F.col("is_trusted").alias("listed"),
        )
        hosts_df = hosts_df.unionByName(overrides_df, allowMissingColumns=True)
    n_allowed, n_blocked = (
        F.count_if(F.col("ruling") == verdict) for verdict in (ALLOW, BLOCK)
    )
    has_spam_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(spam_words)).cast("array<string>")
    )
    inferred_trust = F.when(
        has_spam_word | (2 * n_blocked > F.count("is_page")), False
    ).when(n_allowed > n_blocked, True)
    return (
        hosts_df.filter("host != ''")
        .groupBy("host")
        .agg(F.coalesce(F.min("listed"), inferred_trust).alias("is_trusted"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    reputation: ReputationConfig = ReputationConfig(),
    seeds: DataFrame | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> UrlVerdicts:
    """Assign a verdict to every page. `rules` may be of any size and has the columns `host`, `path` and `verdict`.

    A page's host is the part of its URL from the first '://' to the next '/', '?' or '#', with A-Z
    lowercased. Its path runs from there to '?' or '#'. A rule matches pages on its host or any
    subdomain whose path starts with the rule's path. The longest match wins; on a tie, block wins.

    Pages that match no rule inherit their host's verdict. `seeds` optionally lists hosts with an
    `is_trusted` flag, which overrides the seed status inferred as described in `ReputationConfig`.
    A host listed as both trusted and untrusted is blocked.

    A URL that is null or has no '://' has an empty host and path, has no reputation, and is allowed.
    Null or empty HTML has no links, and long HTML is not truncated. Rules with a null host or verdict
    are ignored, and a null rule path matches every path. Duplicate rows and rows with null ids are
    preserved, and empty input produces empty output. Other columns are ignored, regardless of their
    names. HTML is never shuffled.
    """
    parsed_df = _extract_host_and_path(pages, url, named(page_id).alias("page_id"))
    rule_matches_df = _with_matching_rule(parsed_df, rules)
    with temporary_workspace(pages.sparkSession, "host-graph") as workspace:
        links_df = workspace.store(
            extract_host_links(
                _extract_host_and_path(
                    pages, url, named(html).cast("string").alias("html")
                )
            )
        )
        seed_hosts_df = _build_seed_hosts(
            rule_matches_df, links_df, reputation.spam_words, seeds
        )
        scores_df = propagate_trust(
            links_df,
            seed_hosts_df,
            reputation.damping,
            reputation.iterations,
            workspace,
        )
        is_distrusted = F.col("distrust") - F.col("trust") > reputation.margin
        host_lookup = LookupTable(
            scores_df.withColumn(
                "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
            )
        )
    classified_df = host_lookup.join_to(
        rule_matches_df, "host", keys_like=parsed_df
    ).select(
        *parsed_df.columns,
        "rule",
        F.coalesce("ruling", "verdict", F.lit(ALLOW)).alias("verdict"),
        *(
            F.zeroifnull(score_col).alias(score_col)
            for score_col in ("trust", "distrust")
        ),
    )
    return UrlVerdicts(classified_df, host_lookup.rows)
