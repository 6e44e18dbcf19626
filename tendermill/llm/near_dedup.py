"""Near-duplicate detection using a chosen-path set similarity join.

Identical shingle sets are deduplicated first. The distinct sets descend a forest of chosen-path trees without their
text, a few levels per pass, and text is fetched only for sets that share a node with another set. In every pass:

* A node whose sets are already in one component is resolved.
* A node with few outsiders (sets outside its largest component) is compared exhaustively: each outsider is compared
  with every member, in tiles of bounded size. In the first pass, these are the small nodes.
* An oversized node is only compared within slices, which is enough to merge a large cluster of duplicates at linear
  cost, and all its sets descend further. At the maximum depth it is compared exhaustively as well.

Any two sets that keep sharing a node are therefore compared or connected, and a cluster is never expanded into pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tendermill.llm.bloom import BlockedBloomFilter, filter_duplicate_keys
from tendermill.llm.chosen_paths import Forest
from tendermill.llm.rows import (
    split_repeat_ranges,
    keyed,
    explode_repeat_ranges,
    join_deduplicated_rows,
    unnest_row,
)
from tendermill.llm.shingles import (
    N_TOKENS,
    cluster_by_similarity,
    minwise_tokens,
    shingle_sets,
)
from tendermill.llm.words import iter_text_batches, whitespace_alphabet
from tendermill.operators.components import connected_components
from tendermill.operators.joins import semi_join, lookup_join
from tendermill.operators.ranking import first_per_key
from tendermill.sources.folders import (
    Location,
    materialize,
    scratch_folder,
    write_and_read,
)

_LEVELS_PER_PASS = 4
# Larger sets get a higher weight, so that tiles are bounded in bytes as well as in rows.
_SHINGLES_PER_WEIGHT = 2_048
_LEAVES_PER_TILE = 10
_SETS_PER_BATCH = 1_024


class SimilarityConfig(NamedTuple):
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. The forest has enough trees to find a pair exactly at the threshold with probability ``recall``,
    even if its nodes stay oversized down to ``max_depth``. Most pairs are resolved at much shallower depths, where the
    defaults miss fewer than one in 10,000. A node with at most ``leaf_size`` outsiders is compared exhaustively.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    leaf_size: int = 128
    max_depth: int = 12
    seed: int = 0


def _compute_sketches(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's ``n_shingles``, a ``digest`` of its full shingle set and its MinHash ``tokens``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = whitespace_alphabet()
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"]):
                sets = shingle_sets(texts, alphabet, config.shingle_words)
                yield pa.record_batch(
                    {
                        "doc_key": batch["doc_key"][row_slice],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "digest": [xxh3_128_digest(shingles) for shingles in sets],
                        "tokens": [
                            tokens.tobytes()
                            for tokens in minwise_tokens(sets, config.seed)
                        ],
                    }
                )

    schema = f"doc_key {rows.schema['doc_key'].dataType.simpleString()}, n_shingles long, digest binary, tokens binary"
    return rows.select("doc_key", "text").mapInArrow(sketch_batches, schema)


def _descend_forest(sets: DataFrame, forest: Forest, levels: int) -> DataFrame:
    """Return one row for each ``node`` that a set reaches after descending ``levels`` from its current ``nodes``."""
    passthrough_cols = ["set_id", "component", "weight"]

    def descend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _SETS_PER_BATCH):
                sub_batch = batch.slice(offset, _SETS_PER_BATCH)
                tokens = np.frombuffer(
                    b"".join(sub_batch["tokens"].to_pylist()), np.uint16
                ).reshape(-1, N_TOKENS)
                set_indices = np.repeat(
                    np.arange(len(sub_batch)),
                    pc.list_value_length(sub_batch["nodes"]).to_numpy(),
                )
                set_indices, nodes = forest.descend(
                    tokens, set_indices, sub_batch["nodes"].flatten().to_numpy(), levels
                )
                yield sub_batch.select(passthrough_cols).take(
                    set_indices
                ).append_column("node", pa.array(nodes))

    frontier = sets.select(
        *passthrough_cols, "tokens", col("nodes").cast("array<long>")
    )
    return frontier.mapInArrow(
        descend_batches, "set_id long, component long, weight long, node long"
    )


def _filter_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Keep the members of nodes that span several components, and add per-node statistics.

    The statistics are ``load`` (total weight), ``main`` (largest component), ``outsiders`` (weight outside that
    component) and ``pivot`` (smallest set id).
    """
    component_stats = members.groupBy("node", "component").agg(
        F.sum("weight").alias("load"), F.min("set_id").alias("pivot")
    )
    node_stats = component_stats.groupBy("node").agg(
        F.sum("load").alias("load"),
        (F.sum("load") - F.max("load")).alias("outsiders"),
        F.max(struct("load", "component"))["component"].alias("main"),
        F.min("pivot").alias("pivot"),
    )
    return lookup_join(members, node_stats.filter("outsiders > 0"), ["node"], "inner")


def _assign_tiles(
    members: DataFrame, is_exhaustive: Column, leaf_size: int, nodes_per_set: float
) -> DataFrame:
    """Assign each set to every ``tile`` in which it is compared.

    A node's tiles form a grid. Every member is replicated across one row, and every probe set is also replicated across
    one column, so it shares a tile with each member. The probes are the outsiders, or only the pivot in an oversized
    node. Tiles are keyed by pivot, so the many nodes that the trees form around one cluster share tiles and each text
    is shuffled only a few times. Larger nodes are salted over more buckets, so that a shared tile holds at most a few
    leaves.
    """

    def count_slices(load_col: str) -> Column:
        return F.pow(
            lit(2), greatest(F.ceil(log2(col(load_col) / leaf_size)), lit(0))
        ).cast("int")

    def assign_slice(count_col: str) -> Column:
        return pmod(xxhash64(lit(count_col), "pivot", "set_id"), col(count_col)).cast(
            "int"
        )

    def replicate_to_tiles(
        sets: DataFrame, count_col: str, grid_row: Column, grid_column: Column
    ) -> DataFrame:
        n_salt_buckets = F.ceil(
            least(col("load") / leaf_size, lit(1)) * nodes_per_set / _LEAVES_PER_TILE
        )
        tile = xxhash64(
            "pivot",
            pmod("node", n_salt_buckets),
            "rows",
            "columns",
            grid_row,
            grid_column,
        )
        return explode_repeat_ranges(
            split_repeat_ranges(sets, count_col), count_col
        ).select(tile.alias("tile"), "set_id", "component")

    n_columns = when(is_exhaustive, count_slices("outsiders")).otherwise(1)
    grid = members.withColumns({"rows": count_slices("load"), "columns": n_columns})
    is_probe = when(is_exhaustive, col("component") != col("main")).otherwise(
        col("set_id") == col("pivot")
    )
    member_tiles = replicate_to_tiles(
        grid, "columns", assign_slice("rows"), col("number")
    )
    probe_tiles = replicate_to_tiles(
        grid.filter(is_probe & (col("rows") > 1)),
        "rows",
        col("number"),
        assign_slice("columns"),
    )
    return member_tiles.union(probe_tiles).distinct()


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets in each tile and return just enough edges to connect the matching components."""
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)

    def iter_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        alphabet = whitespace_alphabet()
        for batch in batches:
            for row_slice, batch_texts in iter_text_batches(batch["text"]):
                sets = shingle_sets(batch_texts, alphabet, config.shingle_words)
                yield from zip(
                    batch["tile"][row_slice].to_pylist(),
                    batch["component"][row_slice].to_pylist(),
                    sets,
                )

    def compare_within_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges: set[tuple[int, int]] = set()
        for _, members in groupby(iter_shingle_sets(batches), itemgetter(0)):
            _, components, sets = zip(*members)
            representatives = (
                components[idx] for idx in cluster_by_similarity(sets, threshold)
            )
            edges.update(
                edge for edge in zip(components, representatives) if edge[0] != edge[1]
            )
            if len(edges) >= _SETS_PER_BATCH:
                yield pa.record_batch(list(zip(*edges)), ["one", "other"])
                edges.clear()
        if edges:
            yield pa.record_batch(list(zip(*edges)), ["one", "other"])

    tile_texts = (
        lookup_join(tiles, texts, ["set_id"], "inner")
        .repartition("tile")
        .sortWithinPartitions("tile", "component")
    )
    return tile_texts.select("tile", "component", "text").mapInArrow(
        compare_within_tiles, "one long, other long"
    )


def _with_components(sets: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(sets, labels, ["set_id"]).withColumn(
        "component", coalesce("component", "set_id")
    )


def _cluster_similar_sets(
    rows: DataFrame, sets: DataFrame, config: SimilarityConfig, scratch_dir: Location
) -> DataFrame:
    """Return ``set_id`` and ``component`` for each set linked, directly or transitively, to one with a smaller id."""
    forest = Forest.for_recall(
        config.threshold, config.recall, config.max_depth, config.seed
    )
    depth = min(_LEVELS_PER_PASS, config.max_depth)
    root_frontier = sets.withColumns(
        {"component": col("set_id"), "nodes": lit(forest.roots)}
    )
    members = filter_duplicate_keys(
        _descend_forest(root_frontier, forest, depth), "node", scratch_dir / "nodes"
    )

    candidate_sets = write_and_read(
        semi_join(sets.drop("digest", "n_shingles"), members, ["set_id"]),
        scratch_dir / "wanted",
    )
    texts = BlockedBloomFilter(candidate_sets, "doc_key").possible_hits(
        rows.select("doc_key", "text")
    )
    candidates = write_and_read(
        join_deduplicated_rows(texts, candidate_sets).drop("doc_key"),
        scratch_dir / "candidates",
    )

    labels = members.select("set_id", "component").limit(0)
    while True:
        depth_dir = scratch_dir / f"depth-{depth}"
        members = write_and_read(_filter_unresolved_nodes(members), depth_dir / "open")
        is_exhaustive = (col("outsiders") <= config.leaf_size) | lit(
            depth == config.max_depth
        )
        tiles = _assign_tiles(
            members, is_exhaustive, config.leaf_size, forest.nodes_per_set(depth)
        )
        edges = write_and_read(
            _find_similarity_edges(tiles, candidates.select("set_id", "text"), config),
            depth_dir / "links",
        )
        if not edges.isEmpty():
            labels = connected_components(edges.union(labels)).withColumnRenamed(
                "node", "set_id"
            )

        oversized_node_members = members.filter(~is_exhaustive)
        if oversized_node_members.isEmpty():
            return labels
        frontier = oversized_node_members.groupBy("set_id").agg(
            collect_list("node").alias("nodes")
        )
        frontier = _with_components(
            frontier.join(candidates.drop("text"), "set_id"), labels
        )
        levels = min(_LEVELS_PER_PASS, config.max_depth - depth)
        members = write_and_read(
            _descend_forest(frontier, forest, levels), depth_dir / "below"
        )
        depth = depth + levels


def _assign_doc_components(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_key``, ``n_shingles`` and the key of the ``first`` document in its component."""
    if not 0 < config.threshold <= 1 or min(config.shingle_words, config.max_depth) < 1:
        raise ValueError(
            f"the threshold must lie in (0, 1], and shingles and trees can't be empty: {config}"
        )
    with scratch_folder(rows.sparkSession, "near-duplicates") as scratch_dir:
        sketches = write_and_read(
            _compute_sketches(rows, config), scratch_dir / "sketches"
        )
        sets = first_per_key(
            sketches.filter("n_shingles > 0"), ["digest"], [col("doc_key")]
        )
        weight = least(
            F.ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT),
            lit(ceil(config.leaf_size / 4)),
        )
        sets = sets.withColumns(
            {"set_id": monotonically_increasing_id(), "weight": weight}
        )
        sets = write_and_read(sets, scratch_dir / "sets")

        labelled_sets = _with_components(
            sets.select("set_id", "digest", "doc_key"),
            _cluster_similar_sets(rows, sets, config, scratch_dir),
        )
        first_keys = labelled_sets.groupBy("component").agg(
            F.min("doc_key").alias("first")
        )
        first_keys = lookup_join(labelled_sets, first_keys, ["component"]).select(
            "digest", "first"
        )
        doc_components = lookup_join(sketches.drop("tokens"), first_keys, ["digest"])
        first_key = coalesce("first", "doc_key").alias("first")
        return materialize(
            doc_components.select("doc_key", "n_shingles", first_key), "families"
        )


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and whether it ``is_first`` in its component.

    Text is split on ASCII whitespace with A-Z lowercased, and every link is verified on the full sets of 64-bit shingle
    hashes. ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null;
    a hash of the text breaks ties between equal ids. A text shorter than a shingle forms a single shingle, long texts
    are compared in full, and texts that are null or have no words are never linked. Duplicate rows get the same
    result. Other columns are ignored, and empty input returns no rows.
    """
    doc_components = _assign_doc_components(keyed(docs), config)
    is_first = (col("doc_key") == col("first")).alias("is_first")
    return doc_components.select(
        "doc_key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        is_first,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the first document in each :func:`near_duplicates` component."""
    rows = keyed(docs)
    first_keys = (
        _assign_doc_components(rows, config)
        .select(col("first").alias("doc_key"))
        .distinct()
    )
    return unnest_row(join_deduplicated_rows(rows, first_keys))
