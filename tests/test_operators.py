import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from tendermill.functions.ordering import ascending, descending
from tendermill.operators import components
from tendermill.operators.joins import lookup_join, anti_join_small_batch
from tendermill.operators.ranking import first_per_key, running_total, top_n
from tendermill.operators.sampling import stratified_split
from tendermill.sources.folders import CheckpointChain
from tests.support import assert_same_rows, make_df, settings


def _collect_as_tuples(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def test_null_join_keys_match_only_with_match_nulls(spark):
    df = make_df(spark, key=["a", "b", None])
    lookup_df = make_df(spark, key=["a", None], n=[1, 2])
    assert _collect_as_tuples(lookup_join(df, lookup_df, ["key"])) == {
        ("a", 1),
        ("b", None),
        (None, None),
    }
    assert _collect_as_tuples(
        lookup_join(df, lookup_df, ["key"], match_nulls=True)
    ) == {("a", 1), ("b", None), (None, 2)}
    assert _collect_as_tuples(
        anti_join_small_batch(df, lookup_df, ["key"], match_nulls=True)
    ) == {("b",)}


def test_first_per_key_and_top_n_sort_nulls_last(spark):
    df = make_df(spark, key=["a", "a", None, None], n=[None, 1, 2, 3])
    assert _collect_as_tuples(first_per_key(df, ["key"], ascending("n"))) == {
        ("a", 1),
        (None, 2),
    }
    assert _collect_as_tuples(top_n(df, descending("n"), 3)) == {
        (1, None, 3),
        (2, None, 2),
        (3, "a", 1),
    }


def test_running_total_accumulates_across_range_partitions(spark):
    rows = [{"group": ["a", "b", None][n % 3], "n": n} for n in range(300)]
    expected = [
        row
        | {
            "before": sum(
                other["n"]
                for other in rows
                if other["group"] == row["group"] and other["n"] < row["n"]
            )
        }
        | {"total": sum(other["n"] for other in rows if other["group"] == row["group"])}
        for row in rows
    ]
    input_df = make_df(
        spark, group=[row["group"] for row in rows], n=[row["n"] for row in rows]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            running_total(input_df, col("n"), order="n", within=["group"]), expected
        )


def _expected_connected_components(
    edges: list[tuple[int, int]],
) -> set[tuple[int, int]]:
    groups: list[set[int]] = []
    for edge in map(set, edges):
        groups = [group for group in groups if not group & edge] + [
            edge.union(*(g for g in groups if g & edge))
        ]
    return {
        (node, min(group)) for group in groups for node in group if node != min(group)
    }


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    rng, checkpoint_calls = random.Random(3), []
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((499, leaf) for leaf in range(400, 500))]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    original_materialize = CheckpointChain.materialize
    monkeypatch.setattr(
        CheckpointChain,
        "materialize",
        lambda *args: checkpoint_calls.append(1) or original_materialize(*args),
    )

    src_nodes, dst_nodes = zip(*edges)
    assert _collect_as_tuples(
        components.connected_components(make_df(spark, one=src_nodes, other=dst_nodes))
    ) == _expected_connected_components(edges)
    assert len(checkpoint_calls) <= 12


@pytest.fixture(scope="module")
def labelled(spark):
    """Return a labelled DataFrame in which a third of the rows are duplicates of one row."""
    labels = (
        ["copies"] * 400 + ["common"] * 787 + ["rare"] * 7 + [None] * 5 + ["single"]
    )
    return make_df(
        spark,
        label=labels,
        n=[0 if label == "copies" else n for n, label in enumerate(labels)],
    )


def test_stratified_split_holds_out_exact_fraction_per_label(labelled):
    split_df = stratified_split(labelled, "label", 0.2, seed=42)
    test_rows = [row for row in split_df.collect() if row.split == "test"]
    assert Counter(row.label for row in test_rows) == {
        "copies": 80,
        "common": 157,
        "rare": 1,
        None: 1,
    }
    assert 55 < sum(row.n < 793 for row in test_rows if row.label == "common") < 102
    assert_same_rows(split_df.drop("split"), labelled)


def test_stratified_split_depends_on_seed_but_not_on_partitioning(labelled):
    split_df = stratified_split(labelled, "label", 0.2, seed=42)
    assert_same_rows(
        stratified_split(
            labelled.orderBy(desc("n")).repartition(3), "label", 0.2, seed=42
        ),
        split_df,
    )
    assert _collect_as_tuples(
        stratified_split(labelled, "label", 0.2, seed=43)
    ) != _collect_as_tuples(split_df)
