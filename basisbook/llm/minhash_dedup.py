"""Group near-duplicate documents using a chosen-path similarity join.

The join follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each tree node samples 1/similarity MinHash tokens on average and partitions its documents by the
value of each. Similar pairs tend to share at least one path, while dissimilar pairs separate
quickly. Small nodes are compared exhaustively, oversized nodes are split further, and the target
recall determines the number of independent trees. Every edge is verified on the full shingle sets.

Only connected components are needed, so already connected documents are never compared. Identical
sets share one vertex, and each vertex is first compared with its most central candidate. A node's
effective size is then its number of *probe vertices*: those outside its dominant (largest)
component. If that component is a large group of near duplicates that branching cannot split, each
probe vertex is first compared with one random tile of it. A large group is therefore connected in
linear time, and compared with the remaining probe vertices once rather than in every tree.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    md5,
    mode,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from basisbook.functions.frames import (
    lookup_join,
    map_sorted_groups,
    prepare_for_skew_join,
    union_by_name,
)
from basisbook.llm import shingles
from basisbook.llm.common.arrays import (
    expand_ranges,
    binary_to_matrix,
    mix64,
    index_in_run,
    flatten_lists,
)
from basisbook.llm.common.frames import (
    KEY_COLUMNS,
    ROW_COLUMN,
    pack_documents,
    map_batches,
    save,
    checkpoint_with_count,
    checkpoint_with_metric,
    make_text_udf,
)
from basisbook.llm.common.groups import find_components, assign_duplicate_groups
from basisbook.llm.common.repeats import Fingerprints, find_duplicate_positions
from basisbook.llm.common.tiles import TILE_COLUMNS, iter_candidate_pairs, assign_tiles
from basisbook.session import get_max_group_rows

_DOCUMENT_KEY_COLUMNS = ["document_high", "document_low"]
_MEMBERS_SCHEMA = StructType().add("node", "long").add("vertex", "long")

# Each step descends this many levels within a task before node sizes are counted.
_LEVELS_PER_STEP = 3
_NUM_STEPS = 3
_MAX_TREES = 1_000
# Up to this many probe vertices, comparing sketches is cheaper than the shuffles of another step.
_SMALL_NODE_SIZE = 1_024
_PAIR_BATCH_SIZE = 1 << 14
_INITIAL_QUOTA = 4
_QUOTA_GROWTH_FACTOR = 32


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.75,
    *,
    recall: float = 0.995,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `n_shingles`, `component_id` and `kept` flag.

    Documents are linked if the Jaccard similarity of their word shingles, with A-Z lower-cased, is
    at least `similarity`. A component is identified by its smallest id. `recall` is the worst-case
    probability of finding a link: for a pair exactly at the threshold whose nodes stay oversized.

    Returns one row per input row, so empty input gives empty output. Null or blank texts are never
    linked, and texts are never truncated. Rows with a duplicate id are separate documents, and tie
    if they are in the same group. Null ids are not used as component ids; a group with only null
    ids has a null `component_id` and is kept. Other columns are ignored.
    """
    texts = _pack_with_document_key(documents, id_column, text_column).drop(ROW_COLUMN)
    groups = _compute_groups(texts, shingle_words, Forest.reaching(recall, similarity))
    return groups.select(
        col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.75,
    *,
    recall: float = 0.995,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`."""
    packed = _pack_with_document_key(documents, id_column, text_column)
    groups = _compute_groups(
        packed.drop(ROW_COLUMN), shingle_words, Forest.reaching(recall, similarity)
    )
    representatives = (
        groups.filter("kept")
        .groupBy("group")
        .agg(F.min(struct(*_DOCUMENT_KEY_COLUMNS)).alias("first"))
    )
    kept_keys = save(representatives.select("first.*"))
    return (
        packed.dropDuplicates(_DOCUMENT_KEY_COLUMNS)
        .join(kept_keys, _DOCUMENT_KEY_COLUMNS)
        .select(f"{ROW_COLUMN}.*")
    )


@dataclass(frozen=True)
class Forest:
    """Independent chosen-path trees. A node's id is its path hash, which seeds token sampling."""

    similarity: float
    trees: int

    @classmethod
    def reaching(cls, recall: float, similarity: float) -> "Forest":
        """Return the smallest forest that achieves `recall` for pairs at the threshold."""
        if not 0 < similarity <= 1:
            raise ValueError(
                f"A similarity must be above 0 and at most 1, not {similarity}"
            )
        num_tokens, extra_token_prob = divmod(1 / similarity, 1)
        match_rates = np.linspace(0, 1, shingles.NUM_MINHASH_TOKENS + 1)
        survival_probs = np.ones_like(match_rates)
        for _ in range(_NUM_STEPS * _LEVELS_PER_STEP):
            branch_probs = match_rates * survival_probs
            survival_probs = 1 - (1 - branch_probs) ** num_tokens * (
                1 - extra_token_prob * branch_probs
            )
        match_probs = shingles.token_match_probabilities(similarity)
        for num_trees in range(1, _MAX_TREES + 1):
            if match_probs @ (1 - survival_probs) ** num_trees <= 1 - recall:
                return cls(similarity, num_trees)
        raise ValueError(f"{_MAX_TREES} trees do not reach a recall of {recall}")

    def branch(
        self, sketches: pa.Array, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend one step from `nodes` for the sets in `rows`, returning all (row, node) pairs."""
        tokens = binary_to_matrix(sketches, np.uint16, shingles.NUM_MINHASH_TOKENS)
        for _ in range(_LEVELS_PER_STEP):
            seeds = mix64(nodes)
            parents, branch_indices = expand_ranges(
                1, (1 / self.similarity + (seeds >> 11) / 2**53).astype(int)
            )
            rows = rows[parents]
            branch_hashes = mix64(seeds[parents] + branch_indices.astype(np.uint64))
            nodes = mix64(
                branch_hashes
                ^ tokens[rows, branch_hashes % shingles.NUM_MINHASH_TOKENS]
            )
        return rows, nodes

    def first_nodes(self, sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's initial nodes by applying `branch` from the root of every tree."""
        return self.branch(
            sketches, *np.divmod(np.arange(len(sketches) * self.trees), self.trees)
        )


class _DuplicateGraph:
    """Graph of the edges verified so far. `connected` maps linked vertices to their `component`."""

    def __init__(self, candidates: DataFrame, shingle_words: int, similarity: float):
        self._suspects = candidates
        self._similarity = similarity
        is_link = make_text_udf(
            partial(shingles.are_similar, shingle_words, similarity), "boolean"
        )
        # Prevent Spark from pushing the UDF into the condition of the join that fetches the texts.
        self._is_link = is_link.asNondeterministic()
        self._links: list[DataFrame] = []
        self._count = 0
        self.connected = (
            candidates.select("vertex", "vertex").toDF("vertex", "component").limit(0)
        )

    def propose(self, tiles: DataFrame, quota: int) -> DataFrame:
        """Return unconnected pairs passing the sketch filters, with a `quota` per tile and probe."""
        sketches = self.label(
            self._suspects.select("vertex", "n_shingles", "tokens", "parity")
        )
        members = tiles.select("tile", inline("members")).join(sketches, "vertex")
        compare = partial(_find_top_candidates, self._similarity, quota)
        schema = StructType.fromDDL(
            "tile binary, one long, other long, is_over_quota boolean"
        )
        return map_sorted_groups(members, ["tile"], ["vertex"], compare, schema)

    def confirm(self, pairs: DataFrame) -> None:
        """Verify (`one`, `other`) pairs on their full shingle sets and add the matches as edges."""
        pairs = pairs.select("one", "other").distinct()
        for endpoint in pairs.columns:
            texts = self._suspects.select("vertex", "text").toDF(
                endpoint, f"{endpoint}_text"
            )
            pairs = pairs.join(texts, endpoint)
        compared = pairs.withColumn("is_link", self._is_link("one_text", "other_text"))
        edges, num_edges = checkpoint_with_count(
            compared.filter("is_link").select("one", "other")
        )
        if num_edges:
            self._links.append(edges)
            self._count += num_edges
            self.connected = find_components(union_by_name(*self._links), self._count)

    def label(self, df: DataFrame) -> DataFrame:
        """Add a `label` column with each vertex's component, or its own id if it has no edges."""
        joined = df.join(self.connected, "vertex", "left")
        return joined.withColumn("label", coalesce("component", "vertex")).drop(
            "component"
        )


def _pack_with_document_key(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Apply `pack_documents` and rename its key, as `KEY_COLUMNS` identifies a shingle set here."""
    packed = pack_documents(documents, id_column, text_column)
    return packed.withColumnsRenamed(dict(zip(KEY_COLUMNS, _DOCUMENT_KEY_COLUMNS)))


def _compute_groups(texts: DataFrame, shingle_words: int, forest: Forest) -> DataFrame:
    sketch_udf = make_text_udf(
        partial(shingles.sketch, shingle_words), shingles.SKETCH_SCHEMA
    )
    sketches = save(
        texts.withColumn("sketch", sketch_udf("text")).select(
            "id", *_DOCUMENT_KEY_COLUMNS, "sketch.*"
        )
    )
    candidates = _suspects(texts, sketches.filter(col("n_shingles") > 0), forest)
    candidate_tokens = candidates.select("vertex", "tokens", "positions")
    members = save(
        map_batches(
            candidate_tokens, partial(_assign_initial_nodes, forest), _MEMBERS_SCHEMA
        )
    )
    graph = _DuplicateGraph(candidates, shingle_words, forest.similarity)
    graph.confirm(_pair_with_node_centres(members))
    tiles = _build_leaf_tiles(members, candidates, graph, forest)

    # Verify each set's top candidates first, since pairs that become connected need no comparison.
    # Increase the quota until no tile exceeds it.
    quota = _INITIAL_QUOTA
    while True:
        pairs, num_over_quota = checkpoint_with_metric(
            graph.propose(tiles, quota), count_if("is_over_quota")
        )
        graph.confirm(pairs)
        if not num_over_quota:
            break
        tiles = save(tiles.join(pairs.filter("is_over_quota"), "tile", "left_semi"))
        quota *= _QUOTA_GROWTH_FACTOR
    linked = candidates.join(graph.connected, "vertex").select(
        *KEY_COLUMNS, "component"
    )
    # Use the document key for empty shingle sets so they are not treated as duplicates.
    keys = {
        set_key: when(col("n_shingles") > 0, col(set_key)).otherwise(col(document_key))
        for set_key, document_key in zip(KEY_COLUMNS, _DOCUMENT_KEY_COLUMNS)
    }
    return assign_duplicate_groups(
        sketches.drop("tokens", "parity").withColumns(keys), linked
    )


def _suspects(texts: DataFrame, sketches: DataFrame, forest: Forest) -> DataFrame:
    """Return a `vertex` id, sketch and text for each set sharing an initial node with another."""
    paths_per_set = forest.trees / forest.similarity**_LEVELS_PER_STEP
    shared_positions = find_duplicate_positions(
        sketches.select(*KEY_COLUMNS, col("tokens").alias("text")),
        partial(_compute_fingerprints, forest),
        int(sketches.count() * paths_per_set),
        across_keys=True,
    )
    candidate_sets = save(
        sketches.drop("id")
        .dropDuplicates(KEY_COLUMNS)
        .join(shared_positions, KEY_COLUMNS)
    )
    with_text = (
        texts.drop("id")
        .dropDuplicates(_DOCUMENT_KEY_COLUMNS)
        .join(candidate_sets, _DOCUMENT_KEY_COLUMNS)
        .drop(*_DOCUMENT_KEY_COLUMNS)
    )
    return save(with_text.withColumn("vertex", monotonically_increasing_id()))


def _compute_fingerprints(forest: Forest, batch: pa.RecordBatch) -> Fingerprints:
    rows, nodes = forest.first_nodes(batch["text"])
    return rows, index_in_run(rows), [nodes]


def _assign_initial_nodes(forest: Forest, batch: pa.RecordBatch) -> dict:
    """Assign each set to the initial nodes selected by its `positions`."""
    rows, nodes = forest.first_nodes(batch["tokens"])
    member_rows, positions = flatten_lists(batch["positions"])
    shared_nodes = nodes[np.searchsorted(rows, member_rows) + positions.to_numpy()]
    return {
        "node": shared_nodes.astype(np.int64),
        "vertex": batch["vertex"].take(member_rows),
    }


def _assign_child_nodes(forest: Forest, batch: pa.RecordBatch) -> dict:
    """Assign each set to the nodes one step below its current `nodes`."""
    rows, parents = flatten_lists(batch["nodes"])
    rows, nodes = forest.branch(batch["tokens"], rows, parents.to_numpy())
    return {"node": nodes.astype(np.int64), "vertex": batch["vertex"].take(rows)}


def _pair_with_node_centres(members: DataFrame) -> DataFrame:
    """Pair each vertex with the most frequent centre of its nodes.

    A vertex's centrality is the total size of its nodes, which estimates its similarity to all
    other vertices.
    """
    centrality = (
        members.join(prepare_for_skew_join(members.groupBy("node").count()), "node")
        .groupBy("vertex")
        .agg(F.sum("count").alias("reach"), collect_list("node").alias("nodes"))
    )
    centres = (
        centrality.withColumn("node", explode("nodes"))
        .groupBy("node")
        .agg(max_by("vertex", struct("reach", "vertex")).alias("centre"))
    )
    return (
        members.join(prepare_for_skew_join(centres), "node")
        .groupBy(col("vertex").alias("one"))
        .agg(mode("centre", deterministic=True).alias("other"))
        .filter(col("one") != col("other"))
    )


def _build_leaf_tiles(
    members: DataFrame, candidates: DataFrame, graph: _DuplicateGraph, forest: Forest
) -> DataFrame:
    """Split oversized nodes, then tile each leaf to pair every probe vertex with every member."""
    leaves = []
    for step in range(1, _NUM_STEPS + 1):
        nodes, any_oversized = _find_unresolved_nodes(members, graph)
        if not any_oversized or step == _NUM_STEPS:
            leaves.append(nodes)
            break
        leaves.append(nodes.filter(~col("is_crowded")))
        parents = (
            nodes.filter("is_crowded")
            .groupBy("vertex")
            .agg(collect_list("node").alias("nodes"))
            .join(candidates.select("vertex", "tokens"), "vertex")
        )
        members = save(
            map_batches(parents, partial(_assign_child_nodes, forest), _MEMBERS_SCHEMA)
        )
    members = _merge_dominant_group_leaves(union_by_name(*leaves)).select(
        "node", "vertex", "stored", "probing"
    )
    return save(
        _deduplicate_tiles(
            assign_tiles(members, ["node"], ["vertex"], _SMALL_NODE_SIZE), TILE_COLUMNS
        )
    )


def _merge_dominant_group_leaves(leaves: DataFrame) -> DataFrame:
    """Merge leaves with the same dominant group into one node if that takes fewer comparisons.

    A large group dominates a leaf in most trees, with mostly the same probe vertices. Probe
    vertices also stay in their original leaves to be compared with each other, so every pair that
    shared a leaf is still covered.
    """
    is_probe = col("probing")
    dominant_size = col("main.count")
    group_leaves = leaves.filter(dominant_size > 1).withColumn(
        "family", col("main.label")
    )
    merged_members = group_leaves.groupBy("family", "vertex").agg(
        bool_and(is_probe).alias("probing"),
        F.sum(when(is_probe, dominant_size.cast("double"))).alias("meetings"),
    )
    merged_cost = count_if(is_probe).cast("double") * count_if(~is_probe)
    merge_decisions = merged_members.groupBy("family").agg(
        (merged_cost < F.sum("meetings")).alias("is_pooled")
    )
    groups_to_merge, num_groups = checkpoint_with_count(
        merge_decisions.filter("is_pooled")
    )
    if not num_groups:
        return leaves

    join = partial(
        lookup_join, keys=["family"], spread_by=["vertex"], dimension_rows=num_groups
    )
    has_other_probes = is_probe & (col("size") - dominant_size > 1)
    return union_by_name(
        leaves.filter(dominant_size == 1),
        join(group_leaves, groups_to_merge, how="left").filter(
            col("is_pooled").isNull() | has_other_probes
        ),
        join(merged_members, groups_to_merge).withColumns(
            {"node": xxhash64("family"), "stored": ~is_probe}
        ),
    )


def _deduplicate_tiles(members: DataFrame, tile_columns: list[str]) -> DataFrame:
    """Return each distinct `tile` and its `members`, as the same leaf often recurs across trees."""
    return (
        members.groupBy("node", *tile_columns)
        .agg(
            sort_array(collect_list(struct("vertex", "stored", "probing"))).alias(
                "members"
            )
        )
        .select("members")
        .distinct()
        .withColumn("tile", unhex(md5(to_json("members"))))
    )


def _find_unresolved_nodes(
    members: DataFrame, graph: _DuplicateGraph
) -> tuple[DataFrame, bool]:
    """Return the members of nodes with multiple components, and whether any node is oversized.

    Members outside the dominant group are flagged as `probing`. In oversized nodes with a large
    dominant group, they are compared with random tiles of it while each round halves their number.
    """
    max_node_size = min(_SMALL_NODE_SIZE, get_max_group_rows(members.sparkSession))
    has_large_group = col("is_crowded") & (col("main.count") > max_node_size)
    prev_num_unmatched = math.inf
    num_probes = col("size") - col("main.count")
    roles = {"stored": lit(True), "probing": col("label") != col("main.label")}
    for attempt in count():
        labelled = graph.label(members.select("node", "vertex"))
        nodes = (
            labelled.groupBy("node", "label")
            .count()
            .groupBy("node")
            .agg(
                F.max(struct("count", "label")).alias("main"),
                F.sum("count").alias("size"),
            )
            .filter(num_probes > 0)
            .withColumn("is_crowded", num_probes > max_node_size)
        )
        members, (num_oversized_rows, num_unmatched) = checkpoint_with_metric(
            labelled.join(prepare_for_skew_join(nodes), "node").withColumns(roles),
            array(count_if("is_crowded"), count_if(has_large_group & col("probing"))),
        )
        if not 0 < num_unmatched <= prev_num_unmatched / 2:
            return members, num_oversized_rows > 0
        bucket = pmod(
            xxhash64(lit(attempt), "node", "vertex"), ceil(col("size") / max_node_size)
        )
        random_tiles = _deduplicate_tiles(
            members.filter(has_large_group).withColumn("part", bucket), ["part"]
        )
        graph.confirm(graph.propose(random_tiles, quota=0))
        prev_num_unmatched = num_unmatched


def _find_top_candidates(
    similarity: float, quota: int, table: pa.Table, tiles: list[range]
) -> dict:
    """Return each set's top `quota` candidates, plus one more to flag an exceeded quota."""
    vertices, labels, sizes = (
        table[name].to_numpy() for name in ("vertex", "label", "n_shingles")
    )
    parity = binary_to_matrix(
        table["parity"].combine_chunks(), np.uint64, shingles.NUM_PARITY_WORDS
    )
    tokens = binary_to_matrix(
        table["tokens"].combine_chunks(), np.uint16, shingles.NUM_MINHASH_TOKENS
    )
    min_matches = shingles.min_matching_tokens(similarity)
    results = [np.zeros((3, 0), np.int64)]
    for pairs in map(np.array, iter_candidate_pairs(table, tiles, _PAIR_BATCH_SIZE)):
        pairs = pairs[:, np.not_equal(*labels[pairs])]
        min_symmetric_diff = np.bitwise_count(np.bitwise_xor(*parity[pairs])).sum(
            axis=1, dtype=np.int64
        )
        min_symmetric_diff = np.maximum(
            min_symmetric_diff, abs(np.subtract(*sizes[pairs]))
        )
        total_size = np.add(*sizes[pairs])
        pairs = pairs[
            :,
            (total_size - min_symmetric_diff) / (total_size + min_symmetric_diff)
            >= similarity,
        ]
        match_counts = np.equal(*tokens[pairs]).sum(axis=1)
        order = np.lexsort([-match_counts, pairs[0]])
        pairs = pairs[:, order[match_counts[order] >= min_matches]]
        ranks = index_in_run(pairs[0])
        results.append(np.vstack([pairs, ranks])[:, ranks <= quota])
    probing, stored, ranks = np.hstack(results)
    left, right = np.sort([vertices[probing], vertices[stored]], axis=0)
    tile_ids = table["tile"].take(probing)
    return {
        "tile": tile_ids,
        "one": left,
        "other": right,
        "is_over_quota": ranks == quota,
    }
