"""Model registry and the warehouse that resolves, builds and exposes the models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tendermill.operators.reshaping import union_tables
from tendermill.session import run_concurrently
from tendermill.sources.dataset import Dataset
from tendermill.sources.folders import create_output_folder
from tendermill.sources.tables import SnapshotTable
from tendermill.warehouse import bronze, gold, silver

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Model:
    """A model definition. ``define`` receives the ``parents`` (models of earlier layers), then the ``sources``."""

    layer: str
    materialized: str
    define: Callable[..., DataFrame]
    parents: tuple[str, ...] = ()
    sources: tuple[str, ...] = ()
    ignores_winners: bool = False


_CLEAN_INPUTS = ("clean_lots", "clean_notices", "organizations")
_ENRICHED_INPUTS = ("lots_enriched",)

MODELS = {
    "clean_notices": Model(
        "bronze", "view", bronze.clean_notices, sources=("notices",)
    ),
    "clean_lots": Model("bronze", "view", bronze.clean_lots, sources=("lots",)),
    "award_criteria": Model(
        "bronze", "view", bronze.unchanged, sources=("award_criteria",)
    ),
    "organizations": Model(
        "bronze", "view", bronze.unchanged, sources=("organizations",)
    ),
    "staged_notices": Model("silver", "view", bronze.unchanged, sources=("notices",)),
    "lots_enriched": Model(
        "silver", "table", silver.enrich_lots, _CLEAN_INPUTS, ("cpv_codes",)
    ),
    "notices_enriched": Model(
        "silver", "table", silver.enrich_notices, _CLEAN_INPUTS, ("cpv_codes",)
    ),
    "market_kpis": Model(
        "gold", "table", gold.market_kpis, _ENRICHED_INPUTS, ignores_winners=True
    ),
    "open_it_lots": Model(
        "gold",
        "table",
        gold.open_it_lots,
        _ENRICHED_INPUTS,
        ("prior_scores",),
        ignores_winners=True,
    ),
    "award_summary": Model("gold", "view", gold.award_summary, _ENRICHED_INPUTS),
}

_EURO_COLUMNS = ("lot_value_eur", "total_value_eur", "total_won_eur")


def sum_euro_column(df: DataFrame) -> Column:
    """Return the sum of a model's euro column, or null if it has no such column."""
    return F.sum(
        next(
            (col(name) for name in _EURO_COLUMNS if name in df.columns), lit(None)
        ).cast("double")
    )


def select_with_ancestors(selection: Iterable[str]) -> set[str]:
    """Resolve model and layer names to a set of model names, including all upstream dependencies."""
    selected = set()
    for selector in selection:
        names = [
            name for name, model in MODELS.items() if selector in (name, model.layer)
        ]
        if not names:
            raise ValueError(
                f"{selector!r} is neither a model nor a layer; choose from {[*LAYERS, *MODELS]}"
            )
        selected.update(
            names, *(select_with_ancestors(MODELS[name].parents) for name in names)
        )
    return selected


class Warehouse:
    """Builds and reads the models for a set of source tables.

    ``warehouse[name]`` scans the model's table if it has been materialized at ``location``. Otherwise it returns a
    lazy plan over the sources, from which Spark prunes whatever the final query doesn't need.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Callable[[str], DataFrame],
        location: str | None = None,
    ):
        self.spark = spark
        self.source = source
        self.location = location
        self._known: dict[str, DataFrame] = {}

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, location: str | None = None
    ) -> Warehouse:
        """Create a warehouse that reads its source tables from ``data_dir``."""
        return cls(spark, Dataset(spark, data_dir).read, location)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._known:
            self._known[name] = (
                self.table(name).read() if self._is_built(name) else self._define(name)
            )
        return self._known[name]

    def lots_without_winners(self) -> DataFrame:
        """Return ``lots_enriched`` without the winner columns. Saves a scan of the lots if it isn't materialized."""
        if self._is_built("lots_enriched"):
            return self["lots_enriched"].drop(*silver.WINNER_COLUMNS)
        context = silver.LotContext.of(
            self["clean_notices"], self["organizations"], self.source("cpv_codes")
        )
        return context.enrich(self["clean_lots"])

    def table(self, name: str) -> SnapshotTable:
        """Return the snapshot table that a model is materialized to."""
        return SnapshotTable(self.spark, f"{self.location}/{MODELS[name].layer}/{name}")

    def build(self, *selection: str) -> Warehouse:
        """Build the selected models or layers (all by default) and their ancestors in dependency order.

        Tables are overwritten, and all built models are registered as temp views. Models within a layer are built
        concurrently; if one fails, no later layer is started.
        """
        selected = select_with_ancestors(selection or LAYERS)
        self.location = self.location or create_output_folder(self.spark, "warehouse")
        self._known.clear()
        for layer in LAYERS:
            names = [name for name in selected if MODELS[name].layer == layer]
            cache_parties = (
                sum("organizations" in MODELS[name].parents for name in names) > 1
            )
            with (
                silver.shared_parties(self["organizations"])
                if cache_parties
                else nullcontext()
            ):
                run_concurrently(self.spark, self._build_one, names)
        self.register(*selection)
        return self

    def rebuild(self, name: str) -> DataFrame:
        """Rebuild one model's table directly from the sources, without materializing its ancestors."""
        self.location = self.location or create_output_folder(self.spark, "warehouse")
        self._known = {
            name: self.table(name).replace(Warehouse(self.spark, self.source)[name])
        }
        return self._known[name]

    def register(self, *selection: str) -> None:
        """Register the selected models or layers (all by default) as temp views named ``<layer>_<model>``."""
        for name in select_with_ancestors(selection or LAYERS):
            self[name].createOrReplaceTempView(f"{MODELS[name].layer}_{name}")

    def summary(self, *selection: str) -> DataFrame:
        """Return the row count and euro total of each model, for reconciliation across layers."""
        selected = select_with_ancestors(selection or LAYERS)
        return union_tables(
            self._summary_of(name) for name in MODELS if name in selected
        )

    def _define(self, name: str) -> DataFrame:
        model = MODELS[name]
        parent_dfs = (
            [self.lots_without_winners()]
            if model.ignores_winners
            else map(self.__getitem__, model.parents)
        )
        return model.define(*parent_dfs, *map(self.source, model.sources))

    def _is_built(self, name: str) -> bool:
        return (
            bool(self.location)
            and MODELS[name].materialized == "table"
            and self.table(name).exists()
        )

    def _build_one(self, name: str) -> None:
        model, df = MODELS[name], self._define(name)
        if model.materialized == "table":
            df = self.table(name).replace(df)
        self._known[name] = df
        log.info("built %s %s %s", model.layer, model.materialized, name)

    def _summary_of(self, name: str) -> DataFrame:
        model, df = MODELS[name], self[name]
        return df.agg(
            lit(name).alias("model"),
            lit(model.layer).alias("layer"),
            lit(model.materialized).alias("materialized"),
            count("*").alias("row_count"),
            sum_euro_column(df).alias("value_eur"),
        )
