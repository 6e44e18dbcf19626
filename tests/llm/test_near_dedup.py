import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tendermill.llm import near_dedup, queries, shingles
from tendermill.llm.chosen_paths import Forest
from tendermill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, read_rows, collect_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _brute_force_components(docs: list[tuple], shingle_size: int) -> list[dict]:
    shingle_sets = []
    for _, text, *_ in docs:
        words = tuple(split_words((text or "").translate(_LOWER)))
        shingle_sets.append(
            {
                words[start : start + shingle_size]
                for start in range(max(len(words) - shingle_size, 0) + 1)
            }
            - {()}
        )
    components = [{i} for i in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingle_sets[left] & shingle_sets[right])
            >= 4 * (min_size + max_size)
        ):
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    component_ids = [
        min({docs[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        {"doc_id": doc[0], "n_shingles": len(shingle_set), "component_id": component_id}
        for doc, shingle_set, component_id in zip(docs, shingle_sets, component_ids)
    ]


def _near_duplicate_documents() -> list[tuple]:
    """Build near-threshold variants, a chain of overlapping texts, exact duplicates, and non-duplicates sharing a long passage."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    chain = generate_text("chain", 500).split(" ")
    texts = [replace_random_words(base, i, 1 + i % 7) for i in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 400, 8)]
    texts += [generate_text("copy", 30)] * 40 + [
        f"{passage} {generate_text(i, 25)}" for i in range(60)
    ]
    return [(i * 37 % len(texts), text) for i, text in enumerate(texts)]


def test_sample_data_matches_brute_force_pairwise_comparison(spark, medium):
    expected = _brute_force_components(
        [(row["doc_id"], row["text"]) for row in read_rows(medium, "documents")], 4
    )
    expected = [
        row | {"kept": row["doc_id"] == row["component_id"]} for row in expected
    ]
    assert_same_rows(queries.near_duplicate_components(spark, medium), expected)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(leaf_size=8),
        SimilarityConfig(leaf_size=4, max_depth=2, recall=0.9999),
    ],
)
def test_oversized_nodes_preserve_connected_components(spark, similarity):
    components_df = near_duplicates(
        documents(spark, _near_duplicate_documents()), similarity
    )
    assert_same_rows(
        components_df.drop("is_first"),
        _brute_force_components(_near_duplicate_documents(), 5),
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    words = generate_text("edge", 104).split(" ")
    docs = edge_case_documents() + [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
    ]
    docs += [
        (4, "É b"),
        (5, "é B"),
        (6, "é\tb"),
        (7, replace_random_words(generate_text("long", 60_000, 40), 0, 300)),
    ]
    expected = _brute_force_components(docs, 5)
    assert [row["component_id"] for row in expected[-7:]] == [1, 1, 3, 4, 5, 5, 7]
    assert_same_rows(
        near_duplicates(with_conflicting_columns(documents(spark, docs))).drop(
            "is_first"
        ),
        expected,
    )

    deduplicated_rows = collect_rows(
        drop_near_duplicates(with_conflicting_columns(documents(spark, docs)))
    )
    expected_ids = [
        1,
        3,
        4,
        5,
        7,
        9001,
        9002,
        9003,
        9004,
        9006,
        9008,
        9009,
        9010,
        9010,
        None,
        None,
    ]
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(expected_ids)
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_tiles_are_bounded_and_pair_unclustered_sets_with_all_node_members(spark):
    members_df = make_df(
        spark,
        set_id=list(range(600)),
        component=[set_id * (set_id >= 560) for set_id in range(600)],
    )
    members_df = near_dedup._filter_unresolved_nodes(
        members_df.withColumns({"node": lit(1), "weight": lit(1)})
    )
    tiles = defaultdict(set)
    for row in collect_rows(
        near_dedup._assign_tiles(members_df, lit(True), leaf_size=16, nodes_per_set=1)
    ):
        tiles[row["tile"]].add(row["set_id"])
    assert max(map(len, tiles.values())) < 48
    for unclustered_id in range(560, 600):
        assert (
            len(
                set().union(
                    *(tile for tile in tiles.values() if unclustered_id in tile)
                )
            )
            == 600
        )


@pytest.mark.parametrize("depth", [4, 12])
def test_pairs_at_threshold_meet_expected_recall(depth):
    forest = Forest.for_recall(0.8, 0.99, 12, seed=0)
    n_pairs = 1_500
    unions = np.random.default_rng(1).integers(
        1 << 64, size=(n_pairs, 100), dtype=np.uint64
    )
    pair_ids = np.repeat(np.arange(n_pairs), forest.n_trees)
    roots = np.tile(forest.roots, n_pairs)
    tokens_by_side = [
        shingles.minwise_tokens(list(shingle_sets), 0)
        for shingle_sets in (unions[:, :90], unions[:, 10:])
    ]
    left_nodes, right_nodes = (
        set(
            zip(
                *(
                    array.tolist()
                    for array in forest.descend(tokens, pair_ids, roots, depth)
                )
            )
        )
        for tokens in tokens_by_side
    )
    assert (
        len({pair_id for pair_id, _ in left_nodes & right_nodes}) / n_pairs
        >= forest.recall(0.8, depth) - 0.01
    )
    assert forest.recall(0.8, depth) >= (0.9999 if depth == 4 else 0.99)


def test_intersection_counts_accumulate_across_shingle_blocks(monkeypatch):
    monkeypatch.setattr(shingles, "_CELLS_AT_ONCE", 28)
    shingle_sets = [
        np.arange(start, start + 90, dtype=np.uint64) for start in (0, 31, 10, 20)
    ]
    assert shingles.cluster_by_similarity(shingle_sets, Fraction(4, 5)).tolist() == [
        0,
        1,
        0,
        0,
    ]
