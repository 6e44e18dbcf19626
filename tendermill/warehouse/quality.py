"""Data quality checks for the stored tables: uniqueness, not-null and referential integrity."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tendermill.operators.joins import lookup_join
from tendermill.operators.reshaping import union_tables
from tendermill.vocabulary import LOT_KEY, NOTICE_ID

TableReader = Callable[[str], DataFrame]


class ColumnCheck(NamedTuple):
    """A 'unique' or 'not_null' constraint on a column."""

    table_name: str
    column_name: str
    test: str


class ForeignKey(NamedTuple):
    """A foreign key constraint: the values of ``columns`` must exist in the ``parent`` table."""

    name: str
    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


CHECKS = (
    ColumnCheck("notices", NOTICE_ID, "unique"),
    ColumnCheck("notices", NOTICE_ID, "not_null"),
    ColumnCheck("lots", NOTICE_ID, "not_null"),
)

FOREIGN_KEYS = (
    ForeignKey("lot_notice", "lots", (NOTICE_ID,), "notices", (NOTICE_ID,)),
    ForeignKey(
        "criterion_notice", "award_criteria", (NOTICE_ID,), "notices", (NOTICE_ID,)
    ),
    ForeignKey(
        "organization_notice", "organizations", (NOTICE_ID,), "notices", (NOTICE_ID,)
    ),
    ForeignKey("criterion_lot", "award_criteria", LOT_KEY, "lots", LOT_KEY),
    ForeignKey(
        "notice_buyer",
        "notices",
        (NOTICE_ID, "buyer_org_ref"),
        "organizations",
        (NOTICE_ID, "org_ref"),
    ),
    ForeignKey(
        "lot_winner",
        "lots",
        (NOTICE_ID, "tenderer_org_ref"),
        "organizations",
        (NOTICE_ID, "org_ref"),
    ),
    ForeignKey("lot_category", "lots", ("cpv_code",), "cpv_codes", ("code",)),
)


def _check_label_columns(check: ColumnCheck) -> list[Column]:
    return [lit(value).alias(field) for field, value in check._asdict().items()]


def _evaluate_check(read_table: TableReader, check: ColumnCheck) -> DataFrame:
    """Evaluate a check, returning each row group's ``value``, row count (``rows``) and 0/1 ``failures`` flag."""
    values = read_table(check.table_name).select(col(check.column_name).alias("value"))
    if check.test == "not_null":
        return values.withColumns(
            {"rows": lit(1), "failures": isnull("value").cast("int")}
        )
    if check.test == "unique":
        is_duplicate = col("value").isNotNull() & (col("rows") > 1)
        return (
            values.groupBy("value")
            .agg(count("*").alias("rows"))
            .withColumn("failures", is_duplicate.cast("int"))
        )
    raise ValueError(f"unknown test {check.test!r}; choose 'unique' or 'not_null'")


def run_checks(
    read_table: TableReader, checks: Sequence[ColumnCheck] = CHECKS
) -> DataFrame:
    """Return one row per check with its failing value and row counts. A failing check doesn't stop the others."""
    metrics = {
        "checked_rows": col("rows"),
        "failures": col("failures"),
        "failing_rows": col("failures") * col("rows"),
    }
    totals = [
        coalesce(F.sum(metric), lit(0)).alias(name) for name, metric in metrics.items()
    ]
    results = union_tables(
        _evaluate_check(read_table, check).agg(*_check_label_columns(check), *totals)
        for check in checks
    )
    return results.withColumn("passed", col("failures") == 0)


def find_failing_keys(
    read_table: TableReader, checks: Sequence[ColumnCheck] = CHECKS
) -> DataFrame:
    """Return every value that fails a check, cast to string, with its row count."""
    failures = union_tables(
        _evaluate_check(read_table, check)
        .filter("failures > 0")
        .select(*_check_label_columns(check), col("value").cast("string"), "rows")
        for check in checks
    )
    return failures.groupBy(*ColumnCheck._fields, "value").agg(
        F.sum("rows").alias("rows")
    )


def check_foreign_keys(
    read_table: TableReader, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one row per foreign key, counting its non-null references, orphaned rows and affected notices."""

    def count_orphans(foreign_key: ForeignKey) -> DataFrame:
        keys = list(foreign_key.columns)
        parent_keys = (
            read_table(foreign_key.parent)
            .select(*foreign_key.parent_columns)
            .toDF(*keys)
            .distinct()
        )
        parent_keys = parent_keys.withColumn("found", lit(True))
        child_counts = (
            read_table(foreign_key.table)
            .dropna(subset=keys)
            .groupBy(*dict.fromkeys([*keys, NOTICE_ID]))
            .count()
        )
        # Join keys that include the notice id are now unique; a key shared by many notices can still be skewed.
        joined = (
            child_counts.join(parent_keys, keys, "left")
            if NOTICE_ID in keys
            else lookup_join(child_counts, parent_keys, keys)
        )

        broken_notice = when(isnull("found"), col(NOTICE_ID)).alias("broken_notice")
        notice_counts = joined.groupBy(broken_notice).agg(F.sum("count").alias("count"))
        broken_rows = when(col("broken_notice").isNotNull(), col("count"))
        return notice_counts.agg(
            lit(foreign_key.name).alias("relation"),
            coalesce(F.sum("count"), lit(0)).alias("checked_rows"),
            coalesce(F.sum(broken_rows), lit(0)).alias("broken_rows"),
            count("broken_notice").alias("broken_notices"),
        )

    return union_tables(map(count_orphans, foreign_keys))
