"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Deduplicate documents by shingle set, so exact duplicates add no comparisons.
2. Partition the sets into cells by their rarest shingles, so that any two sets that could match share a cell (prefix
   filtering). A single tree over the whole corpus would have saturated bitmaps.
3. Split each cell into trees of bounded size. Each pair of trees in a cell is a unit of work, matched by dual-tree
   traversal. It emits only a match count and one spanning edge per set, never the matching pairs.
4. Compute connected components from the spanning edges.

Counting matches requires comparing every pair of trees in a cell. Components are cheaper: each tree is first compared
with only itself and its two neighbours, and the next pass skips pairs within the cell's largest component by weight.

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickyard.llm.documents import (
    doc_id,
    document_key,
    sanitize_text,
    with_keys_as_ids,
    semi_join_keys,
)
from tickyard.llm.signature_tree import (
    Level,
    label_components,
    build_shared_bitmaps,
    similar_pairs,
)
from tickyard.llm.tasks import (
    aggregate_corpus_counts,
    flatten_lists,
    build_list_array,
    map_texts,
)
from tickyard.llm.words import Words, distinct, run_hashes
from tickyard.operators.components import connected_components
from tickyard.operators.lookup import join_lookup
from tickyard.session import materialize_as_parquet

SHINGLES_PER_TREE = 1 << 19
# Each set uses at least this much of a tree's capacity, which also bounds the number of sets per tree.
_MIN_WEIGHT = 512
_CELLS_PER_TREE = 8
_NUM_COUNTERS = 1 << 20
# Offsets from a tree to itself and its neighbours. They cover all pairs in a cell with no more trees than offsets.
_NEIGHBOUR_OFFSETS = (-1, 0, 1)
_SET_COLUMNS = ("key", "digest", "node", "copies", "weight")


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the sets of ``width``-word shingles must have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity lies between 1 and 100 percent."
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.percent // 100)

    def sure_probes(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of a set's probes are guaranteed to occur in any matching set."""
        return 1 + self.least_overlap(sizes) // 32

    def probes(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length: how many of a set's rarest shingles are used to find candidates."""
        return sizes - self.least_overlap(sizes) + self.sure_probes(sizes)


@dataclass(frozen=True)
class Rarity:
    """A global shingle ordering: rare shingles first, then those made of common words, then boilerplate.

    Any ordering yields the same matches. This one avoids comparisons between unrelated documents.
    """

    word_levels: np.ndarray
    shingle_levels: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, width: int) -> "Rarity":
        def update_counts(counters: np.ndarray, batch: pa.Array) -> None:
            hashes = _words(batch).hashes()
            np.add.at(counters[:_NUM_COUNTERS], _counter_index(hashes), 1)
            np.add.at(
                counters[_NUM_COUNTERS:], _counter_index(run_hashes(hashes, width)), 1
            )

        word_counts, shingle_counts = aggregate_corpus_counts(
            texts, 2 * _NUM_COUNTERS, update_counts
        ).reshape(2, -1)
        shingle_levels = np.log2(1 + shingle_counts // (2 * shingle_counts.mean() + 16))
        return cls(
            np.log2(1 + word_counts).astype(np.uint8),
            np.minimum(shingle_levels, 7).astype(np.uint8),
        )

    def ranked(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash shingles like ``run_hashes``, with frequency levels in the high bits so rare shingles sort first."""
        shingles = run_hashes(hashes, width)
        prefix_sums = np.cumulative_sum(
            self.word_levels[_counter_index(hashes)],
            dtype=np.uint64,
            include_initial=True,
        )
        word_level_sums = np.minimum(prefix_sums[width:] - prefix_sums[:-width], 255)
        shingle_levels = self.shingle_levels[_counter_index(shingles)].astype(np.uint64)
        return shingle_levels << 61 | word_level_sums << 53 | shingles >> 11


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_COUNTERS - 1)


def _words(texts: pa.Array) -> Words:
    return Words.between_spaces(pc.ascii_lower(texts))


def _build_shingle_sets(
    texts: pa.Array, width: int, hash_shingles=run_hashes
) -> list[np.ndarray]:
    words = _words(texts)
    hashes = words.hashes()
    shingles = hash_shingles(hashes, width)

    def build_set(span: slice) -> np.ndarray:
        if span.stop - span.start < width:
            return hash_shingles(hashes[span], max(span.stop - span.start, 1))
        return distinct(shingles[span.start : span.stop - width + 1])

    return [build_set(span) for span in words.spans()]


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return build_list_array(
        np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
    )


def compute_similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tree_shingles: int = SHINGLES_PER_TREE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width forms one shingle;
    a null text or one without words matches nothing. ``component_id`` is the minimum id in the row's connected
    component, including its own, and ``n_links`` is the number of other rows it matches. Duplicate rows and rows
    with a null id are matched like any other; a component with only null ids has a null ``component_id``.

    ``tree_shingles`` bounds per-task memory and does not affect the result.
    """

    def find_all_links(texts: DataFrame, assignments: DataFrame) -> DataFrame:
        return _join_tree_pairs(texts, assignments, similarity, _all_tree_ids())

    return _assign_components(docs, similarity, tree_shingles, find_all_links)


def compute_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tree_shingles: int = SHINGLES_PER_TREE,
) -> DataFrame:
    """Return the same rows as ``compute_similarity_classes``, without ``n_links``.

    Skipping the counts makes the cost linear rather than quadratic for a near-duplicate cluster that dominates its cells.
    """

    def find_spanning_links(texts: DataFrame, assignments: DataFrame) -> DataFrame:
        links = _join_tree_pairs(
            texts, assignments, similarity, _neighbouring_tree_ids()
        )
        large_cell_sets = assignments.select(
            *_SET_COLUMNS, "visited", inline("cells")
        ).filter(col("trees") > len(_NEIGHBOUR_OFFSETS))
        if large_cell_sets.isEmpty():
            return links
        labelled = materialize_as_parquet(
            connected_components(large_cell_sets, _to_spanning_edges(links)), "crowded"
        )
        return links.union(
            _join_tree_pairs(
                texts,
                _repartition_unresolved_cells(labelled, tree_shingles),
                similarity,
                _all_tree_ids(),
            )
        )

    return _assign_components(
        docs, similarity, tree_shingles, find_spanning_links
    ).drop("n_links")


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    tree_shingles: int,
    find_links: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    texts = docs.select(doc_id(), document_key(), sanitize_text())

    def compute_digests(batch: pa.RecordBatch):
        sets = _build_shingle_sets(batch["text"], similarity.width)
        return (
            batch["doc_id"],
            batch["key"],
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
        )

    digests = materialize_as_parquet(
        map_texts(
            texts,
            compute_digests,
            "doc_id long, key long, n_shingles long, digest binary",
        ),
        "digests",
    )
    by_digest = digests.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    sets = by_digest.agg(
        F.min("key").alias("key"),
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("copies"),
    )
    sets = materialize_as_parquet(
        sets.withColumn("node", monotonically_increasing_id()), "sets"
    )

    probes = _select_probe_shingles(
        semi_join_keys(texts, sets.select("key")), similarity
    )
    assignments = _assign_partitions(
        _find_candidates(probes).join(sets, "key"), tree_shingles
    )
    classes = materialize_as_parquet(
        _classes(sets, find_links(texts, assignments)), "classes"
    )
    return digests.join(classes, "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _select_probe_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's probes (its rarest shingles) and the minimum probe overlap required for a match."""
    rarity = Rarity.of(texts, similarity.width)

    def extract_probes(batch: pa.RecordBatch):
        sets = _build_shingle_sets(batch["text"], similarity.width, rarity.ranked)
        sizes = np.array([len(shingles) for shingles in sets])
        prefixes = [
            shingles[:count]
            for shingles, count in zip(sets, similarity.probes(sizes).tolist())
        ]
        return (
            batch["key"],
            similarity.sure_probes(similarity.least_overlap(sizes)),
            _to_list_array(prefixes),
        )

    probe_lists = materialize_as_parquet(
        map_texts(texts, extract_probes, "key long, needed long, probes array<long>"),
        "probes",
    )
    return probe_lists.select("key", "needed", explode("probes").alias("probe"))


def _find_candidates(probes: DataFrame) -> DataFrame:
    """Return the keys that share enough probes to match, with blocking keys (``leader``) that cover every match.

    A probe's leader is the minimum key containing it. Each key prunes its least frequent leaders, which is safe because
    a matching pair shares more probes than its two keys prune in total. Leaders within a near-duplicate cluster are
    then merged by replacing each with its own most frequent leader.
    """
    probe_stats = probes.groupBy("probe").agg(
        F.min("key").alias("leader"), F.count("*").alias("holders")
    )
    shared_probes = materialize_as_parquet(
        probe_stats.filter("holders > 1").drop("holders"), "shared-probes"
    )
    by_key_and_leader = probes.join(
        shared_probes.hint("shuffle_hash"), "probe"
    ).groupBy("key", "leader")
    key_window = Window.partitionBy("key")
    min_overlap = F.min("needed").over(key_window)
    frequency_window = key_window.orderBy("times", desc("leader"))
    flagged = by_key_and_leader.agg(
        F.count("*").alias("times"), F.min("needed").alias("needed")
    ).withColumns(
        {
            "stays": (F.sum("times").over(key_window) >= min_overlap)
            & (2 * F.sum("times").over(frequency_window) >= min_overlap),
            "is_main": lead("leader").over(frequency_window).isNull(),
        }
    )
    candidates = materialize_as_parquet(
        flagged.filter("stays").select("key", "leader", "is_main"), "followers"
    )
    merged = candidates.join(
        candidates.filter("is_main").selectExpr("key AS leader", "leader AS main"),
        "leader",
        "left",
    )
    return merged.select("key", coalesce("main", "leader").alias("leader")).distinct()


def _assign_partitions(candidates: DataFrame, tree_shingles: int) -> DataFrame:
    """Assign each candidate set to ``cells``, recording its ``tree`` and the total number of ``trees`` in each."""
    weight = least(greatest("n_shingles", lit(_MIN_WEIGHT)), lit(tree_shingles))
    weighted_sets = materialize_as_parquet(
        candidates.withColumn("weight", weight).select(*_SET_COLUMNS, "leader"),
        "candidates",
    )
    leader_stats = weighted_sets.groupBy("leader").agg(
        F.count("*").alias("sets"), F.sum("weight").alias("load")
    )
    leader_stats = materialize_as_parquet(leader_stats.filter("sets > 1"), "leaders")
    cell_count = (
        leader_stats.agg(F.sum("load")).first()[0] or 0
    ) * _CELLS_PER_TREE // tree_shingles + 1
    cell = pmod(xxhash64("leader"), lit(cell_count)).alias("cell")
    cell_members = materialize_as_parquet(
        weighted_sets.join(leader_stats, "leader")
        .select(*_SET_COLUMNS, cell)
        .distinct(),
        "placed",
    )
    tree_counts = cell_members.groupBy("cell").agg(
        ceil(F.sum("weight") / tree_shingles).alias("trees")
    )
    with_tree_counts = cell_members.join(
        materialize_as_parquet(tree_counts, "cells"), "cell"
    )
    assignments = (
        with_tree_counts.withColumn("tree", _hash_to_tree("trees"))
        .groupBy(*_SET_COLUMNS)
        .agg(_collect_cells())
    )
    return materialize_as_parquet(
        assignments.withColumn("visited", col("cells.cell")), "places"
    )


def _repartition_unresolved_cells(members: DataFrame, tree_shingles: int) -> DataFrame:
    """Repartition each cell, assigning its largest ``component`` by weight to the last trees.

    Those sets are already connected, so their ``trees`` counts only the preceding trees, which hold all other sets.
    """
    component_weights = members.groupBy("cell", "component").agg(
        F.sum("weight").alias("load")
    )
    cell_stats = component_weights.groupBy("cell").agg(
        F.max(struct("load", "component"))["component"].alias("settled"),
        ceil(F.max("load") / tree_shingles).alias("settled_trees"),
        ceil((F.sum("load") - F.max("load")) / tree_shingles).alias("open_trees"),
    )
    is_resolved = col("component") == col("settled")
    unresolved_trees = col("open_trees")
    reassigned = join_lookup(
        members, cell_stats.filter(unresolved_trees > 0), ["cell"]
    ).withColumns(
        {
            "tree": when(
                is_resolved, unresolved_trees + _hash_to_tree("settled_trees")
            ).otherwise(_hash_to_tree("open_trees")),
            "trees": when(is_resolved, unresolved_trees).otherwise(
                unresolved_trees + col("settled_trees")
            ),
        }
    )
    return materialize_as_parquet(
        reassigned.groupBy(*_SET_COLUMNS, "visited").agg(_collect_cells()), "unsettled"
    )


def _hash_to_tree(trees: str) -> Column:
    return pmod(xxhash64("node"), trees)


def _collect_cells() -> Column:
    return collect_list(struct("cell", "tree", "trees")).alias("cells")


def _all_tree_ids() -> Column:
    return sequence(lit(0), col("trees") - 1)


def _neighbouring_tree_ids() -> Column:
    return array_distinct(
        array(*(pmod(col("tree") + offset, "trees") for offset in _NEIGHBOUR_OFFSETS))
    )


def _join_tree_pairs(
    texts: DataFrame,
    assignments: DataFrame,
    similarity: SimilarityConfig,
    other_tree_ids: Column,
) -> DataFrame:
    """Return the matching row count and local component ``root`` for each matched set in each tree pair."""

    def compute_shingles(batch: pa.RecordBatch):
        sets = _build_shingle_sets(batch["text"], similarity.width)
        return list(map(xxhash.xxh3_128_digest, sets)), _to_list_array(sets)

    def match_tree_pair(group: pa.Table) -> pa.Table:
        num_sets = len(group)
        group_key = group.slice(0, 1).select(["cell", "low", "high"]).to_pylist()[0]
        shingle_rows, shingles = flatten_lists(group["shingles"])
        cell_rows, cells = flatten_lists(group["visited"])
        # Two sets may share several cells. Compare them only in the one with the lowest id.
        earlier_cell_bitmaps = build_shared_bitmaps(
            num_sets,
            cell_rows[cells < group_key["cell"]],
            cells[cells < group_key["cell"]],
        )
        leaves = Level.of_sets(
            np.bincount(shingle_rows),
            build_shared_bitmaps(num_sets, shingle_rows, shingles),
            earlier_cell_bitmaps,
        )
        in_low_tree = group["tree"].to_numpy() == group_key["low"]
        high_tree_rows = (
            None
            if group_key["low"] == group_key["high"]
            else np.flatnonzero(~in_low_tree)
        )
        left, right = similar_pairs(
            leaves, np.flatnonzero(in_low_tree), high_tree_rows, similarity.percent
        )
        nodes = group["node"].to_numpy()
        copies = group["copies"].to_numpy()
        link_counts = np.zeros(num_sets, np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = nodes[label_components(num_sets, left, right)]
        return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    candidate_texts = semi_join_keys(texts, assignments.select("key"))
    # Duplicate texts occur here only when ids are duplicated.
    sets = map_texts(
        candidate_texts, compute_shingles, "digest binary, shingles array<long>"
    ).dropDuplicates(["digest"])
    tree_pairs = (
        sets.join(assignments.hint("shuffle_hash"), "digest")
        .select("node", "copies", "shingles", "visited", inline("cells"))
        .withColumn("other", explode(other_tree_ids))
        .withColumns({"low": least("tree", "other"), "high": greatest("tree", "other")})
        .groupBy("cell", "low", "high")
    )
    return materialize_as_parquet(
        tree_pairs.applyInArrow(match_tree_pair, "node long, root long, links long"),
        "traversals",
    )


def _to_spanning_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("node AS source", "root AS target")


def _classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each set with exact or near duplicates."""
    matched_sets = (
        links.groupBy("node").agg(F.sum("links").alias("links")).join(sets, "node")
    )
    labelled = materialize_as_parquet(
        connected_components(matched_sets, _to_spanning_edges(links)), "components"
    )
    component_ids = materialize_as_parquet(
        labelled.groupBy("component").agg(F.min("least_id").alias("component_id")),
        "names",
    )
    near_duplicates = labelled.join(component_ids, "component").selectExpr(
        "digest", "component_id", "links + copies - 1 AS n_links"
    )
    exact_duplicates_only = sets.filter("copies > 1").join(
        labelled, "node", "left_anti"
    )
    return near_duplicates.union(
        exact_duplicates_only.selectExpr("digest", "least_id", "copies - 1")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Rows with an id take precedence over rows without one. Texts without words match nothing and are all kept. Rows
    that share an id are kept, deduplicated by text, if any of them is the minimum of its component.
    """
    by_doc_id = compute_similarity_components(
        with_keys_as_ids(docs), similarity
    ).groupBy("doc_id")
    flagged = by_doc_id.agg(
        bool_or(expr("doc_id = component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    retained_ids = materialize_as_parquet(flagged.filter("stays"), "staying")
    unique_ids, duplicate_ids = (
        retained_ids.filter(condition).select("doc_id")
        for condition in ("rows = 1", "rows > 1")
    )
    if duplicate_ids.isEmpty():
        return semi_join_keys(docs, unique_ids)
    duplicate_groups = semi_join_keys(docs, duplicate_ids).groupBy(
        document_key(), sanitize_text()
    )
    return semi_join_keys(docs, unique_ids).union(
        duplicate_groups.agg(first(struct("*")).alias("row")).select("row.*")
    )
