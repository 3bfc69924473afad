"""Deduplicates repeated runs of lines with a suffix array, keeping the first occurrence. No Python runs on the executors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import let, named, unique_column_name
from feedsift.llm.identity import document_key
from feedsift.llm.lcp_intervals import distinct_suffixes, find_lcp_intervals
from feedsift.llm.suffix_array import sort_suffixes
from feedsift.operators.joins import lookup_join, salted_join
from feedsift.sources.scratch import persist_to_scratch, temporary_workspace


@dataclass(frozen=True)
class LineDedupRule:
    """A repeat qualifies if it spans `min_lines` lines, or is one line with `long_line` characters or `many_copies` occurrences.

    All three are inclusive minimums, and the first occurrence is counted. This tolerates a short line that
    repeats once by chance, but catches footers, paragraphs and boilerplate blocks. A line with no letters or
    digits, such as a brace or a horizontal rule, never qualifies on its own.
    """

    min_lines: int = 2
    long_line: int = 50
    many_copies: int = 3

    def __post_init__(self) -> None:
        if self.min_lines < 1:
            raise ValueError("A run has at least one line.")


@dataclass(frozen=True)
class LineDedupResult:
    """`docs` holds the input rows with duplicate lines removed, and their zero-based line numbers in `removed_lines`.

    `longest_run` is the length, in lines, of the longest match with an earlier passage at any removed line.

    `runs`, if requested, holds the maximal repeats, including nested and overlapping ones, that span at least
    `min_lines` or start with a line that qualifies on its own. Each row has the `doc_id` and `line_no` where the
    first occurrence starts, and the `n_lines` shared by all `n_copies` occurrences.
    """

    docs: DataFrame
    runs: DataFrame | None


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_lines(
    docs: DataFrame, rule: LineDedupRule, doc_id: str, text: str
) -> DataFrame:
    """Return one row per non-blank line, with its 128-bit hash as `symbol`. `pos` is consecutive within a document."""

    def to_line_struct(line: Column, line_no: Column) -> Column:
        line_hash = F.struct(
            F.xxhash64(line).alias("high"),
            F.xxhash64(F.octet_length(line), line).alias("low"),
        )
        min_copies_by_length = F.when(
            F.length(line) < rule.long_line, rule.many_copies
        ).otherwise(2)
        min_copies = F.when(line.rlike(r"[\p{L}\p{N}]"), min_copies_by_length)
        fields = F.struct(
            line_no.alias("line_no"),
            line_hash.alias("symbol"),
            min_copies.alias("enough_uses"),
        )
        return F.when(line.rlike(r"\S"), fields)

    lines = F.array_compact(F.transform(_split_lines(named(text)), to_line_struct))
    distinct_docs = docs.select(
        document_key(doc_id, text).alias("doc"), lines.alias("lines")
    ).dropDuplicates(["doc"])
    # Append a null sentinel to leave a gap in `pos` between documents.
    exploded = distinct_docs.select(
        "doc", F.explode(F.array_append("lines", F.lit(None))).alias("line")
    )
    numbered = exploded.withColumn("pos", F.monotonically_increasing_id())
    return numbered.filter(F.col("line").isNotNull()).select("doc", "pos", "line.*")


def _is_single_line_repeat() -> Column:
    return F.col("n_uses") >= F.col("enough_uses")


def _filter_maximal_repeats(
    intervals: DataFrame, suffixes: DataFrame, rule: LineDedupRule
) -> DataFrame:
    """Return the qualifying repeats, excluding any that is a suffix of one starting a line earlier with the same `n_copies`."""
    runs = intervals.select("first.pos", F.col("depth").alias("n_lines"), "n_copies")
    run_suffixes = runs.select(
        (F.col("pos") + 1).alias("pos"),
        (F.col("n_lines") - 1).alias("n_lines"),
        "n_copies",
    )
    maximal_runs = runs.join(run_suffixes, run_suffixes.columns, "anti").join(
        suffixes, "pos"
    )
    qualifying_runs = maximal_runs.filter(
        (F.col("n_lines") >= rule.min_lines) | _is_single_line_repeat()
    )
    return qualifying_runs.select(
        F.col("doc.id").alias("doc_id"), "line_no", "n_lines", "n_copies"
    )


def _with_longest_previous_match(
    suffixes: DataFrame, distinct: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Add `n_repeated`: the depth of the innermost interval that contains both the suffix and an earlier one."""
    innermost_depths = distinct.select(
        "rank", F.greatest("lcp", "next_lcp", "own_lcp").alias("innermost")
    )
    outer_depths = intervals.groupBy("first.pos").agg(
        F.min("outer_depth").alias("beyond_own")
    )
    joined = salted_join(suffixes, innermost_depths, ["rank"], "inner").join(
        outer_depths, "pos", "left"
    )
    return joined.withColumn("n_repeated", F.least("innermost", "beyond_own"))


def _find_duplicate_lines(
    suffixes: DataFrame, distinct: DataFrame, intervals: DataFrame, rule: LineDedupRule
) -> DataFrame:
    """Return each `doc` with the sorted numbers of its duplicate lines and the length of its longest duplicate run.

    Each suffix marks only the minimum number of lines needed to qualify. Subsequent suffixes mark
    the rest of a longer run, which keeps the cost linear in the run length.
    """
    n_repeated = F.col("n_repeated")
    matched = _with_longest_previous_match(
        suffixes.select("rank", "pos", _is_single_line_repeat().alias("alone")),
        distinct,
        intervals,
    )
    n_marked = F.when(n_repeated >= rule.min_lines, rule.min_lines).when(
        (n_repeated > 0) & F.col("alone"), 1
    )
    marked = matched.select(
        F.explode(F.sequence("pos", F.col("pos") + n_marked - 1)).alias("pos"),
        n_repeated,
    )
    deletions = F.struct(
        F.sort_array(F.collect_set("line_no")).alias("lines"),
        F.max(n_repeated).alias("longest"),
    )
    return suffixes.join(marked, "pos").groupBy("doc").agg(deletions)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(_split_lines(text), join_remaining_lines)
    )


def deduplicate_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    doc_id: str = "doc_id",
    text: str = "text",
    with_runs: bool = False,
) -> LineDedupResult:
    """Remove every line in a run that qualifies under `rule` and also occurs at an earlier position.

    Positions are ordered by id (nulls last), then by line; different texts with the same id are ordered by hash.
    Occurrences may be in the same document and may overlap. Lines are split on line feeds and compared
    exactly. Blank lines do not break a run and are never removed. The first occurrence of a line is always kept.

    Null texts stay null, and a text with all its lines removed becomes empty. Rows with the same id and text
    are treated as one document, and each gets the same result. Empty input produces empty output. Other columns
    pass through unless an output column has the same name. Only line hashes are shuffled; the texts are joined
    to the deletions at the end.
    """
    with temporary_workspace(docs.sparkSession, "line-dedup") as work:
        suffixes = sort_suffixes(
            work.store(_hash_lines(docs, rule, doc_id, text)), work
        )
        distinct = distinct_suffixes(suffixes, F.struct("doc", "line_no", "pos"), work)
        intervals = work.store(find_lcp_intervals(distinct, suffixes, work))
        runs = (
            persist_to_scratch(
                _filter_maximal_repeats(intervals, suffixes, rule), "repeated-runs"
            )
            if with_runs
            else None
        )
        key_col, deletions_col = (
            unique_column_name(docs.columns, name) for name in ("_key", "_cuts")
        )
        deletions = _find_duplicate_lines(suffixes, distinct, intervals, rule).toDF(
            key_col, deletions_col
        )
        joined = lookup_join(
            docs.withColumn(key_col, document_key(doc_id, text)), deletions, key_col
        )
    output_columns = {
        text: _remove_lines(named(text), F.col(deletions_col)["lines"]),
        "removed_lines": F.coalesce(F.col(deletions_col)["lines"], F.array()),
        "longest_run": F.zeroifnull(F.col(deletions_col)["longest"]),
    }
    return LineDedupResult(
        joined.withColumns(output_columns).drop(key_col, deletions_col), runs
    )
