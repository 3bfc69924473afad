"""Near-duplicate detection with an exact Jaccard similarity self-join over word shingles.

Each stage is materialized as a table:

1. Prefilter documents that have too many unique shingles to reach the threshold. Checking part of
   the hash range is enough to rule out most documents. Deduplicate the remaining shingle sets.
2. Count token frequencies, one hash partition at a time, and sort each set's tokens rarest first.
3. Generate signatures from each set's extended prefix: single rare tokens, and pairs or triples of frequent ones.
4. Verify each set against one anchor, the most typical set in its largest signature bucket.
   This connects a large near-duplicate cluster with one comparison per member.
5. Verify sets that share a signature but not a verified anchor, in tiles of bounded size.
6. Compute the connected components of the resulting similarity graph.

The only candidate pairs skipped are those already known to be connected, so the clusters match
those of an all-pairs comparison. Shingles are compared by 58-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.llm.arrays import (
    offsets_from_lengths,
    from_lists,
    splitmix64,
    row_counts,
    row_sums,
    to_list_array,
    to_struct_array,
)
from feedsift.llm.batches import (
    Columns,
    iter_batch_chunks,
    map_partitions,
    to_valid_utf8,
    with_batch_columns,
)
from feedsift.llm.components import connected_components
from feedsift.llm.identity import document_key, join_unique_documents
from feedsift.llm.shingles import (
    LAST_BAND,
    TOKEN_BITS,
    overlaps,
    prefix_signatures,
    shingle_sets,
    spanning_forest_edges,
    typicality_scores,
)
from feedsift.operators.joins import LookupTable, lookup_join, salted_join
from feedsift.operators.ordering import force_repartition
from feedsift.sources.scratch import Workspace, persist_to_scratch, temporary_workspace

# The stage 1 prefilter samples this multiple of the fraction of tokens that a match may lack.
_PREFILTER_MARGIN = 1.6

# Target token count per pass in stage 2. Every pass scans all sets, so the number of passes is capped.
_TOKENS_PER_PASS = 2**21
_MAX_PASSES = 4

_EDGE_COLUMNS = ["node", "other", "n_common", "both_sizes"]


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts are linked if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `min_percent`.

    `all_links` reports every link between distinct sets, not just enough to connect each cluster. It also
    adds `n_links` to each document: the number of other rows it matches, including exact duplicates.
    The number of links is then quadratic in the cluster size.
    `count_links` compares the same pairs and computes the same `n_links`, but reports only connecting links.

    Each side of a tile holds about `tile_sets` sets or `tile_tokens` tokens; neither affects the clusters.
    """

    shingle_words: int = 5
    min_percent: int = 80
    all_links: bool = False
    tile_sets: int = 512
    tile_tokens: int = 2**18
    count_links: bool = False

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )

    @property
    def finds_every_link(self) -> bool:
        return self.all_links or self.count_links

    def is_met[Number: (Column, np.ndarray)](
        self, n_common: Number, size_sum: Number
    ) -> Number:
        return 100 * n_common >= self.min_percent * (size_sum - n_common)


@dataclass(frozen=True)
class NearDuplicateResult:
    """Output of `find_near_duplicates`.

    `members` has one row per input row: `doc_id`, `n_shingles`, `set_id` (the lowest id with the same
    shingle set) and `component_id` (the lowest id in its connected component). `links` holds verified
    pairs of sets (`set_id`, `other_id`, `similarity`): either all of them, or enough to connect each component.
    When links are requested, `members` also has the `partner_id` and `similarity` of its set's strongest reported link.
    `representatives` has the document `key` of each component's first member, and that document's `n_rows`.
    """

    members: DataFrame
    links: DataFrame | None
    representatives: DataFrame


def _summarize_shingle_sets(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each document's unique `row` id, shingle set `size` and `digest`, and `screened` prefilter tokens."""
    hash_cutoff = int(
        min(1, _PREFILTER_MARGIN * (1 - rule.min_percent / 100)) * 2**TOKEN_BITS
    )

    def summarize_batch(text_batch: pa.Array) -> Columns:
        tokens, offsets = shingle_sets(text_batch, rule.shingle_words)
        high, low = (
            row_sums(splitmix64(values), offsets, np.uint64).view(np.int64)
            for values in (tokens, ~tokens)
        )
        sampled_tokens = to_list_array(
            tokens[tokens < hash_cutoff],
            offsets_from_lengths(row_counts(tokens < hash_cutoff, offsets)),
        )
        return {
            "size": np.diff(offsets),
            "digest": to_struct_array(high=high, low=low),
            "screened": sampled_tokens,
        }

    schema = (
        "size bigint, digest struct<high: bigint, low: bigint>, screened array<bigint>"
    )
    summaries = with_batch_columns(texts, [F.col("text")], summarize_batch, schema)
    return summaries.drop("text").withColumn("row", F.monotonically_increasing_id())


def _select_candidate_sets(summaries: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return one `node` per distinct set that passes the prefilter, with the `key` of its first document."""
    occurrences = summaries.select("row", F.explode("screened").alias("token"))
    unique_tokens = (
        occurrences.groupBy("token")
        .agg(F.min("row").alias("row"), F.count("*").alias("uses"))
        .filter("uses = 1")
    )
    with_unique_counts = summaries.join(
        unique_tokens.groupBy("row").agg(F.count("*").alias("n_own")), "row", "left"
    )
    max_overlap = F.col("size") - F.zeroifnull("n_own")
    candidates = with_unique_counts.filter(
        (F.col("size") > 0) & rule.is_met(max_overlap, F.col("size") + max_overlap)
    )
    return candidates.groupBy("digest", "size").agg(
        F.min("row").alias("node"), F.min("key").alias("key")
    )


def _shared_tokens(uses: DataFrame, work: Workspace) -> DataFrame:
    """Collect each `node`'s `tokens` that also occur in another set, with the frequency band in the high bits."""
    band = F.least(F.floor(F.log2("count")), F.lit(LAST_BAND)).alias("band")
    token_bands = work.store(
        uses.groupBy("token").count().filter("count > 1").select("token", band)
    )
    ranked_tokens = F.collect_set(
        F.shiftleft("band", TOKEN_BITS) + F.col("token")
    ).alias("tokens")
    return (
        salted_join(uses, token_bands, ["token"], "inner")
        .groupBy("node")
        .agg(ranked_tokens)
    )


def _rank_shared_tokens(
    texts: DataFrame, nodes: DataFrame, rule: SimilarityRule, work: Workspace
) -> DataFrame:
    """Return `node`, `size` and the shared `tokens`, rarest first, for sets that share enough to reach the threshold.

    Exploding to one row per token causes the join's largest shuffles. Each pass releases its shuffle data before the next starts.
    """

    def tokenize(text_batch: pa.Array) -> Columns:
        return {"tokens": to_list_array(*shingle_sets(text_batch, rule.shingle_words))}

    candidate_texts = lookup_join(texts, nodes.select("key", "node"), "key", "inner")
    sets = with_batch_columns(
        candidate_texts, [F.col("text")], tokenize, "tokens array<bigint>"
    ).select("node", "tokens")
    n_passes = min(
        1 + (nodes.agg(F.sum("size")).first()[0] or 0) // _TOKENS_PER_PASS, _MAX_PASSES
    )
    with temporary_workspace(texts.sparkSession, "token-sets") as token_work:
        occurrences = token_work.store(sets).select(
            "node", F.explode("tokens").alias("token")
        )
        partitions = (
            occurrences.filter(F.col("token") % n_passes == pass_index)
            for pass_index in range(n_passes)
        )
        pass_results = [
            work.store(_shared_tokens(partition, token_work))
            for partition in partitions
        ]
    ranked_tokens = F.sort_array(F.flatten(F.collect_list("tokens"))).alias("tokens")
    shared = (
        force_repartition(reduce(lambda acc, df: acc.union(df), pass_results), "node")
        .groupBy("node")
        .agg(ranked_tokens)
    )
    n_shared = F.size("tokens").cast("long")
    return shared.join(nodes.select("node", "size"), "node").filter(
        rule.is_met(n_shared, F.col("size") + n_shared)
    )


def _build_signature_entries(
    sets: DataFrame, rule: SimilarityRule, work: Workspace
) -> DataFrame:
    """Return the (`signature`, `node`, `size`, `reach`) entries that may have a match, with their bucket's `n_sets` and `anchor`."""

    def generate_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_batch_chunks(batches, "tokens"):
            tokens, offsets = from_lists(chunk["tokens"])
            tokens = tokens.to_numpy()
            nodes = chunk["node"].to_numpy()
            sizes = chunk["size"].to_numpy()
            row_ids, signatures, max_match_sizes = prefix_signatures(
                tokens, offsets, sizes, rule.min_percent
            )
            anchor_scores = (
                typicality_scores(tokens, offsets, sizes) + splitmix64(nodes) / 2**64
            )
            yield {
                "signature": signatures,
                "node": nodes[row_ids],
                "size": sizes[row_ids],
                "reach": max_match_sizes,
                "merit": anchor_scores[row_ids],
            }

    schema = "signature bigint, node bigint, size bigint, reach bigint, merit double"
    entries = work.store(map_partitions(sets, generate_signatures, schema))
    buckets = entries.groupBy("signature").agg(
        *_size_bound_aggregates(),
        F.count("*").alias("n_sets"),
        F.max_by("node", "merit").alias("anchor"),
    )
    return _join_within_size_bounds(entries.drop("merit"), buckets.filter("n_sets > 1"))


def _size_bound_aggregates() -> list[Column]:
    return [F.min("size").alias("least_size"), F.max("reach").alias("most_reach")]


def _join_within_size_bounds(entries: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join entries to bucket summaries on `signature`, keeping rows whose size bounds allow a match."""
    joined = salted_join(entries, summaries, ["signature"], "inner")
    return joined.filter("reach >= least_size AND size <= most_reach").drop(
        "least_size", "most_reach"
    )


def _verify_against_anchors(
    entries: DataFrame, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Verify each `node` against its anchor. Its cluster id, `clan`, is the anchor if they match and `~anchor` otherwise."""
    best_anchor = F.max_by(
        "anchor", F.col("n_sets") + F.xxhash64("anchor") / 2.0**64
    ).alias("anchor")
    pairs = entries.groupBy("node").agg(best_anchor).join(sets, "node")
    anchors = sets.select("node", "size", "tokens").toDF(
        "anchor", "other_size", "others"
    )
    pair_overlaps = salted_join(pairs, anchors, ["anchor"], "inner").select(
        "node",
        "anchor",
        F.size(F.array_intersect("tokens", "others")).cast("long").alias("n_common"),
        (F.col("size") + F.col("other_size")).alias("both_sizes"),
    )
    is_linked = (F.col("node") == F.col("anchor")) | rule.is_met(
        F.col("n_common"), F.col("both_sizes")
    )
    # Sets that share a verified anchor are never compared, so treat all anchors as unverified when every link is needed.
    cluster_id = F.when(
        is_linked & F.lit(not rule.finds_every_link), F.col("anchor")
    ).otherwise(F.bitwise_not("anchor"))
    return pair_overlaps.withColumn("clan", cluster_id)


def _find_candidate_cluster_pairs(
    entries: DataFrame, anchored: DataFrame, work: Workspace
) -> DataFrame:
    """Pair each (`node`, `size`, `clan`) with every cluster, `other_clan`, that may hold a match not yet connected to it."""
    clustered_entries = work.store(
        entries.drop("n_sets", "anchor").join(anchored.select("node", "clan"), "node")
    )
    by_cluster = clustered_entries.groupBy(
        "signature", F.col("clan").alias("other_clan")
    )
    summaries = by_cluster.agg(*_size_bound_aggregates(), F.count("*").alias("n_sets"))
    cluster_pairs = _join_within_size_bounds(clustered_entries, summaries).filter(
        "clan != other_clan OR clan < 0 AND n_sets > 1"
    )
    return cluster_pairs.select("node", "size", "clan", "other_clan").distinct()


def _assign_tiles(
    cluster_pairs: DataFrame, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Split both sides of each cluster pair into blocks, and replicate each set to all of its block's tiles."""
    n_blocks = F.ceil(
        F.greatest(F.count("*") / rule.tile_sets, F.sum("size") / rule.tile_tokens)
    )
    block_counts = cluster_pairs.groupBy("clan", "other_clan").agg(
        F.least(n_blocks, F.count("*")).alias("n_blocks")
    )
    pair_block_counts = block_counts.join(
        block_counts.toDF("other_clan", "clan", "other_blocks"), ["clan", "other_clan"]
    )
    assignments = lookup_join(
        cluster_pairs.drop("size"), pair_block_counts, ["clan", "other_clan"], "inner"
    ).join(sets, "node")
    assignments = assignments.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
    )
    block_key = F.array("clan", F.pmod(F.xxhash64("node"), "n_blocks"))
    other_key = F.array("other_clan", "other_block")
    tile = F.xxhash64(
        F.least(block_key, other_key), F.greatest(block_key, other_key)
    ).alias("tile")
    is_left = (block_key <= other_key).alias("is_left")
    is_right = (block_key >= other_key).alias("is_right")
    return assignments.select(tile, is_left, is_right, *sets.columns)


def _compare_tile(tile: pa.Table, rule: SimilarityRule) -> tuple[np.ndarray, ...]:
    """Return a tile's left and right row indices, and pairwise matrices of match flags, overlaps and summed set sizes."""
    tokens, offsets = from_lists(tile["tokens"])
    sizes, is_left, is_right = (
        tile[name].to_numpy() for name in ("size", "is_left", "is_right")
    )
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    n_common = overlaps(tokens.to_numpy(), offsets, is_left, is_right)
    size_sums = sizes[left_rows, None] + sizes[right_rows]
    # Comparing a block with itself produces each pair twice, so keep only one.
    is_unique_pair = (left_rows[:, None] < right_rows) | ~(
        is_right[left_rows, None] & is_left[right_rows]
    )
    return (
        left_rows,
        right_rows,
        is_unique_pair & rule.is_met(n_common, size_sums),
        n_common,
        size_sums,
    )


def _verified(tiles: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Compare each tile once and return its edges, plus (`node`, `n_partners`) rows if `rule.finds_every_link`."""
    schema = pa.schema([(name, pa.int64()) for name in (*_EDGE_COLUMNS, "n_partners")])

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        left_rows, right_rows, is_linked, n_common, size_sums = _compare_tile(
            tile, rule
        )
        edge_indices = (
            np.nonzero(is_linked)
            if rule.all_links
            else spanning_forest_edges(is_linked, left_rows, right_rows)
        )
        endpoints = (
            nodes[left_rows[edge_indices[0]]],
            nodes[right_rows[edge_indices[1]]],
        )
        tables = [
            schema.empty_table(),
            pa.table(
                [*endpoints, n_common[edge_indices], size_sums[edge_indices]],
                _EDGE_COLUMNS,
            ),
        ]
        if rule.finds_every_link:
            n_copies = tile["count"].to_numpy()
            n_neighbors = np.concatenate(
                [is_linked @ n_copies[right_rows], n_copies[left_rows] @ is_linked]
            )
            tables.append(
                pa.table(
                    {
                        "node": nodes[np.concatenate([left_rows, right_rows])],
                        "n_partners": n_neighbors,
                    }
                )
            )
        return pa.concat_tables(tables, promote_options="default")

    return tiles.groupBy("tile").applyInArrow(
        verify_tile, ", ".join(f"{name} bigint" for name in schema.names)
    )


def _build_similarity_edges(
    texts: DataFrame,
    nodes: DataFrame,
    copy_counts: DataFrame,
    rule: SimilarityRule,
    work: Workspace,
) -> DataFrame:
    """Materialize the union of the `_verified` output and the edges from nodes to their anchors."""
    with temporary_workspace(texts.sparkSession, "token-counts") as count_work:
        sets = work.store(_rank_shared_tokens(texts, nodes, rule, count_work))
    entries = work.store(_build_signature_entries(sets, rule, work))
    anchored = work.store(_verify_against_anchors(entries, sets, rule))
    anchor_edges = (
        anchored.filter("clan >= 0 AND node != anchor")
        .withColumnRenamed("anchor", "other")
        .select(*_EDGE_COLUMNS)
    )
    cluster_pairs = work.store(_find_candidate_cluster_pairs(entries, anchored, work))
    tiles = _assign_tiles(
        cluster_pairs,
        (
            sets.join(copy_counts.drop("digest"), "node")
            if rule.finds_every_link
            else sets
        ),
        rule,
    )
    return work.store(
        _verified(tiles, rule).unionByName(anchor_edges, allowMissingColumns=True)
    )


def _count_neighbors(copy_counts: DataFrame, verified: DataFrame) -> DataFrame:
    """Count each `digest`'s other copies plus all copies of its neighbors. Tiles pre-aggregate, so pairs never become rows."""
    counts = copy_counts.join(
        verified.groupBy("node").agg(F.sum("n_partners").alias("n_partners")),
        "node",
        "left",
    )
    return counts.select(
        "digest", (F.col("count") - 1 + F.zeroifnull("n_partners")).alias("n_links")
    )


def _resolve_edge_ids(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the endpoint ids (`set_id`, `other_id`) and the Jaccard `similarity` to each link."""
    id_lookup = LookupTable(nodes.select("node", "key.id"))
    for node_col, id_col in (("node", "set_id"), ("other", "other_id")):
        links = id_lookup.join_to(links, node_col, names=[node_col, id_col])
    return links.withColumn(
        "similarity", F.col("n_common") / (F.col("both_sizes") - F.col("n_common"))
    )


def _find_nearest_neighbors(links: DataFrame) -> DataFrame:
    """Return the `partner_id` and `similarity` of each `node`'s most similar verified neighbor."""
    symmetric_links = links.select("node", "other_id", "similarity").union(
        links.select("other", "set_id", "similarity")
    )
    nearest = F.min(
        F.struct(
            -F.col("similarity"), F.col("other_id").alias("partner_id"), "similarity"
        )
    ).alias("best")
    return (
        symmetric_links.groupBy("node")
        .agg(nearest)
        .select("node", "best.partner_id", "best.similarity")
    )


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    doc_id: str = "doc_id",
    text: str = "text",
    with_links: bool = True,
) -> NearDuplicateResult:
    """Cluster documents whose full texts are near duplicates, directly or transitively.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle. Null texts and texts without words match nothing. The threshold is
    inclusive. Duplicate rows count as exact copies, and each gets its own row in `members`. Null ids
    are included but never chosen as the lowest id. Empty input produces empty output, and other
    columns are ignored regardless of their names.
    """
    texts = docs.select(
        document_key(doc_id, text).alias("key"), to_valid_utf8(text).alias("text")
    )
    with temporary_workspace(docs.sparkSession, "jaccard-join") as work:
        with temporary_workspace(docs.sparkSession, "shingle-screen") as prefilter_work:
            summaries = prefilter_work.store(_summarize_shingle_sets(texts, rule))
            nodes = work.store(_select_candidate_sets(summaries, rule))
            doc_digests = work.store(summaries.select("key", "size", "digest"))
        copy_counts = nodes.select("node", "digest").join(
            doc_digests.groupBy("digest").count(), "digest"
        )
        verified = _build_similarity_edges(texts, nodes, copy_counts, rule, work)
        if rule.finds_every_link:
            doc_digests = lookup_join(
                doc_digests, _count_neighbors(copy_counts, verified), "digest"
            ).fillna({"n_links": 0})
        edges, links = verified.select(*_EDGE_COLUMNS).dropna(), None
        components = nodes.select("node", "digest", "key.id").join(
            connected_components(edges, work), "node", "left"
        )
        if with_links:
            links = persist_to_scratch(
                _resolve_edge_ids(edges, nodes), "near-copy-links"
            )
            components = components.join(_find_nearest_neighbors(links), "node", "left")
        components = work.store(
            components.withColumn("root", F.coalesce("root", "node")).drop("node")
        )
        min_ids = components.groupBy("root").agg(F.min("id").alias("first_id"))
        members = persist_to_scratch(
            lookup_join(
                doc_digests, lookup_join(components, min_ids, "root"), "digest"
            ).drop("digest"),
            "near-copies",
        )

    distinct_docs = members.groupBy("root", "key").agg(F.count("*").alias("n_rows"))
    by_component = distinct_docs.groupBy(
        "root", F.when(F.col("root").isNull(), F.col("key"))
    )
    return NearDuplicateResult(
        members.select(
            F.col("key.id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            F.coalesce("first_id", "key.id").alias("component_id"),
            F.coalesce("id", "key.id").alias("set_id"),
            *(["n_links"] if rule.finds_every_link else []),
            *(["partner_id", "similarity"] if with_links else []),
        ),
        links.select("set_id", "other_id", "similarity") if with_links else None,
        by_component.agg(
            F.min("key").alias("key"), F.min_by("n_rows", "key").alias("n_rows")
        ).select("key", "n_rows"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicates` cluster: the one with the lowest id."""
    representatives = find_near_duplicates(
        docs, rule, doc_id, text, with_links=False
    ).representatives
    return join_unique_documents(
        docs, document_key(doc_id, text), representatives
    ).select("row.*")
