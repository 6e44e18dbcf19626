"""Mix sources to target weights using pivotal dependent rounding.

A source's target gives each of its documents the same expected number of copies. The integer part is always taken.
The fractional parts are rounded pairwise: two documents randomly transfer mass (in words) between them, preserving
the sum and both expectations, until one is fully selected or rejected (Deville and Tillé, "Unequal probability
sampling without replacement through a splitting method", 1998). The other is then paired with the next document.
Small groups run in parallel and each passes its one undecided document up a reduction tree, so no source is ever
collected in one place.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tendermill.functions.arrays import evaluate_once
from tendermill.functions.ordering import ascending_key
from tendermill.llm.rows import (
    WORD_PATTERN,
    split_repeat_ranges,
    keyed,
    explode_repeat_ranges,
    join_deduplicated_rows,
    text_or_empty,
    unnest_row,
)
from tendermill.operators.joins import lookup_join
from tendermill.operators.ranking import running_total
from tendermill.sources.folders import (
    Location,
    materialize,
    scratch_folder,
    write_and_read,
)

Weights = Mapping[str | None, float] | Sequence[float]

FAN_IN = 64
# Mass is stored in fixed-point integer units, so sums don't drift and "fully selected" is an exact comparison.
_UNITS_PER_WORD = 1 << 24


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = running_total(
        sources.withColumn("order", ascending_key("source")), lit(1), "order"
    )
    weight_idx = (col("before") % len(values)).cast("int")
    return ranked.select(
        *sources.columns,
        lit([float(weight) for weight in values])[weight_idx].alias("weight"),
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap (water-filling)."""
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = (col("source_size") * max_copies).cast("double")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _pivotal_step(state: Column, candidate: Column) -> Column:
    """Pair the undecided ``holder`` with a candidate. If the decided one is selected, append it to ``winners``."""
    pivot = state["holder"]
    total_mass = pivot["mass"] + candidate["mass"]
    min_mass = greatest(total_mass - candidate["room"], lit(0))
    max_mass = least(total_mass, pivot["room"])
    pivot_gains_mass = (
        candidate["draw"] * (max_mass - min_mass) < pivot["mass"] - min_mass
    )

    def build_state(decided: Column, undecided: Column) -> Column:
        selected = when(
            decided["mass"] > 0, array_append(state["winners"], decided)
        ).otherwise(state["winners"])
        return struct(undecided.alias("holder"), selected.alias("winners"))

    def transfer_mass(pivot_mass: Column) -> Column:
        new_pivot = pivot.withField("mass", pivot_mass)
        new_candidate = candidate.withField("mass", total_mass - pivot_mass)
        return when(
            (pivot_mass == 0) | (pivot_mass == pivot["room"]),
            build_state(new_pivot, new_candidate),
        ).otherwise(build_state(new_candidate, new_pivot))

    return evaluate_once(
        when(pivot_gains_mass, max_mass).otherwise(min_mass), transfer_mass
    )


def _reduce_level(undecided: DataFrame, level: int, seed: int) -> DataFrame:
    """Round documents in groups of about ``FAN_IN``. Each group emits those selected and at most one undecided."""

    def random_bits(salt: str) -> Column:
        return xxhash64(lit(f"{salt} {level} {seed}"), "doc_key")

    group_id = pmod(
        random_bits("group"), ceil(col("n_documents") / float(FAN_IN**level))
    )
    uniform_draw = shiftrightunsigned(random_bits("draw"), 11) / float(1 << 53)
    entry = struct(
        random_bits("turn").alias("turn"),
        "doc_key",
        "room",
        "mass",
        uniform_draw.alias("draw"),
    )
    groups = undecided.groupBy("source", "n_documents", group_id).agg(
        collect_list(entry).alias("entries")
    )

    def reduce_group(entries: Column) -> Column:
        initial_state = struct(
            entries[0].alias("holder"), F.slice(entries, 1, 0).alias("winners")
        )
        candidates = F.slice(entries, 2, size(entries))
        return aggregate(
            candidates,
            initial_state,
            _pivotal_step,
            lambda acc: array_append(acc["winners"], acc["holder"]),
        )

    # The cast makes every field nullable, because the accumulator must have the same type at every step.
    entries = sort_array("entries").cast(
        groups.schema["entries"].dataType.simpleString()
    )
    return groups.select(
        "source", "n_documents", inline(evaluate_once(entries, reduce_group))
    ).drop("turn", "draw")


def _select_rounded_up_docs(
    fractions: DataFrame, max_source_docs: int, seed: int, scratch_dir: Location
) -> DataFrame:
    """Return the keys of documents that get an extra copy. Each source's final residual is rounded to nearest."""
    selected_dfs, undecided = [], fractions
    for level in count(1):
        reduced = write_and_read(
            _reduce_level(undecided.filter("mass > 0"), level, seed),
            scratch_dir / f"level-{level}",
        )
        if FAN_IN**level >= max_source_docs:
            return reduce(
                DataFrame.unionByName, selected_dfs, reduced.filter("2 * mass >= room")
            ).select("doc_key")
        selected_dfs.append(reduced.filter("mass = room"))
        undecided = reduced.filter("mass < room")


def _plan_copies(
    rows: DataFrame, weights: Weights, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Return each document's input row count (``repeats``) and the total number of ``copies`` those rows get."""
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    row_sizes = rows.select(
        "doc_key", col("doc_key.rank_0").alias("source"), word_count.alias("size")
    )
    with scratch_folder(rows.sparkSession, "mixing") as scratch_dir:
        documents = write_and_read(
            row_sizes.groupBy(*row_sizes.columns).agg(F.count("*").alias("repeats")),
            scratch_dir / "sizes",
        )
        sources = documents.groupBy("source").agg(
            F.sum(col("size") * col("repeats")).alias("source_size"),
            F.count("*").alias("n_documents"),
        )
        sources = _with_targets(
            write_and_read(_with_weights(sources, weights), scratch_dir / "sources"),
            share,
            max_copies,
        )
        documents = lookup_join(documents, sources, ["source"], match_nulls=True)

        sampling_rate = when(
            col("size") > 0, try_divide("target", "source_size")
        ).otherwise(0.0)
        expected_copies = sampling_rate * col("repeats")
        capacity = col("size") * _UNITS_PER_WORD
        mass = ((expected_copies - floor(expected_copies)) * capacity).cast("long")
        fractions = documents.select(
            "source",
            "n_documents",
            "doc_key",
            capacity.alias("room"),
            mass.alias("mass"),
        )
        max_source_docs = sources.agg(F.max("n_documents")).first()[0] or 0
        rounded_up = _select_rounded_up_docs(
            fractions, max_source_docs, seed, scratch_dir
        ).withColumn("extra", lit(1))

        copies = (floor(expected_copies) + coalesce("extra", lit(0))).alias("copies")
        plan = lookup_join(documents, rounded_up, ["doc_key"])
        return materialize(
            plan.select(*row_sizes.columns, "source_size", "target", "repeats", copies),
            "mix",
        )


def _replicate_rows(plan: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times with a zero-based ``number``.

    Large counts are split into ranges and repartitioned before exploding, to avoid skew.
    """
    return explode_repeat_ranges(
        split_repeat_ranges(plan.filter(col(count_col) > 0), count_col).repartition(
            "doc_key", "stretch"
        ),
        count_col,
    )


def _keyed_by_source(docs: DataFrame) -> DataFrame:
    return keyed(
        docs.withColumn("source", col("source").cast("string")), rank_by=["source"]
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row is sampled, without shuffling any text.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0), or a list assigned round-robin to
    the sources in code point order. Null counts as a source and sorts last. The total budget is ``share`` of all
    words. Each source is capped at ``max_copies`` times its own size, and the excess is redistributed by weight.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), its source's ``source_size`` and
    ``target``, ``copies`` and ``taken`` (words). A source's sampled word count differs from its target by at most half
    of one of its documents, and the result depends only on the rows and ``seed``. Null and empty texts have size 0 and
    are never sampled; long texts are never truncated. Duplicate rows all count and split their copies evenly. Null
    ids are treated like any other id, other columns are ignored, and empty input returns no rows.
    """
    rows = _replicate_rows(
        _plan_copies(_keyed_by_source(docs), weights, share, max_copies, seed),
        "repeats",
    )
    rows = rows.withColumn("copies", expr("(copies + number) DIV repeats"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return rows.select(
        "doc_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the corpus planned by :func:`plan_mix`: one row per document copy, with a zero-based ``copy`` index."""
    rows = _keyed_by_source(docs)
    copy_counts = _plan_copies(rows, weights, share, max_copies, seed).select(
        "doc_key", "copies"
    )
    return unnest_row(
        join_deduplicated_rows(rows, _replicate_rows(copy_counts, "copies")),
        copy=col("number"),
    )
