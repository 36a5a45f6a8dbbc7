"""The pipeline from raw tables to enriched deals, shared by most jobs."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.operators import changes, cleaning
from dealwright.operators.enrichment import Dimensions, stage_transitions
from dealwright.primitives.frames import fits_broadcast
from dealwright.settings import EXPORT_DATE
from dealwright.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from dealwright.sources.tables import read_table

# Reads a raw table by name, regardless of where it is stored.
RawReader = Callable[[str], DataFrame]

_COLUMNS_UNUSED_BY_MARTS = (
    "year_established",
    "employees",
    "office_location",
    "product_list_price",
    "close_cohort_month",
)


@dataclass(frozen=True)
class Crm:
    """The cleaned and enriched DataFrames of one export, with deal ages computed at ``as_of``."""

    deals: DataFrame
    dimensions: Dimensions
    enriched: DataFrame
    as_of: date

    @classmethod
    def from_clean(cls, deals: DataFrame, dimensions: Dimensions, as_of: date) -> "Crm":
        """Build an instance from cleaned deals and dimensions."""
        dimensions = dimensions.balanced_for(deals)
        return cls(deals, dimensions, dimensions.enrich(deals, as_of), as_of)

    @classmethod
    def from_raw(cls, reader: RawReader, as_of: date) -> "Crm":
        """Build an instance from the four raw tables."""
        deals = cleaning.clean_opportunities(reader("opportunities"))
        return cls.from_clean(deals, _clean_dimensions(reader), as_of)

    @property
    def transitions(self) -> DataFrame:
        """The enriched deals with the stages that they reached."""
        return stage_transitions(self.enriched)

    def joined_wide(self, bucketed_dir: str | None = None) -> "Crm":
        """Return a copy whose joins are optimized for queries that read most columns.

        A large deals table is written eagerly, bucketed for each dimension too large to broadcast.
        ``bucketed_dir`` holds deals already bucketed by the dimensions' ``first_buckets``.
        """
        enriched = self.dimensions.enrich(
            self.deals, self.as_of, large_first=True, stored_in=bucketed_dir
        )
        return replace(self, enriched=enriched)

    def joined_once(self, all_columns: bool = False) -> "Crm":
        """Return an instance optimized for jobs that read the enriched deals repeatedly.

        Shuffle joins are materialized eagerly. Broadcast and bucketed joins are cheaper to
        recompute than to materialize, so this is a no-op if all three dimensions are broadcast.
        Otherwise, columns that no mart or check reads are dropped unless ``all_columns`` is set.
        """
        if self._joins_by_broadcast():
            return self
        enriched = self.joined_wide().enriched
        projected = (
            enriched if all_columns else enriched.drop(*_COLUMNS_UNUSED_BY_MARTS)
        )
        return self._reusing(projected)

    def joined_for_marts(self, keep: Collection[str] = ()) -> "Crm":
        """Like :meth:`joined_once`, for jobs that read only marts and totals of the enriched deals.

        Closed deals contribute only to aggregates, so their row-level detail columns are set to
        null as soon as no join needs them. Columns in ``keep`` are left intact.
        """
        if self._joins_by_broadcast():
            return self
        deals = _nullify_if_closed(
            self.deals, {"opportunity_id", "deal_stage", "close_date"} - {*keep}
        )
        enriched = replace(self, deals=deals).joined_wide().enriched
        nullified = _nullify_if_closed(enriched, {"account", "product"} - {*keep})
        projected = nullified.drop(*({*_COLUMNS_UNUSED_BY_MARTS} - {*keep}))
        return self._reusing(projected)

    def _reusing(self, enriched: DataFrame) -> "Crm":
        if not self.dimensions.buckets:
            enriched = materialize(enriched, codec=HIGH_COMPRESSION_CODEC)
        return replace(self, enriched=enriched)

    def _joins_by_broadcast(self) -> bool:
        return all(map(fits_broadcast, self.dimensions.by_key().values()))

    def views(self) -> dict[str, DataFrame]:
        """Return the six DataFrames upstream of the marts, keyed by SQL view name."""
        return {
            "clean_opportunities": self.deals,
            "clean_accounts": self.dimensions.accounts,
            "clean_sales_teams": self.dimensions.teams,
            "clean_products": self.dimensions.products,
            "enrich_deals": self.enriched,
            "stage_transitions": self.transitions,
        }

    def register_views(self) -> None:
        """Register :meth:`views` as temporary views, replacing any with the same names."""
        for name, df in self.views().items():
            df.createOrReplaceTempView(name)


def read_crm(spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE) -> Crm:
    """Read, clean and enrich the Parquet export in ``data_dir``."""
    return Crm.from_raw(partial(read_table, spark, data_dir), as_of)


def read_updated_crm(
    spark: SparkSession, data_dir: str, as_of: date, store: bool = True
) -> Crm:
    """Read, clean and enrich the export with the change feed applied.

    Pass ``store=False`` if the caller materializes the deals itself.
    """
    export = read_table(spark, data_dir, "opportunities")
    change_feed = read_table(spark, data_dir, "opportunity_updates")
    deals = cleaning.clean_opportunities(changes.apply_updates(export, change_feed))
    dimensions = read_dimensions(spark, data_dir)
    if store:
        return Crm.from_clean(
            materialize(deals, codec=HIGH_COMPRESSION_CODEC), dimensions, as_of
        )
    # Detect skewed join keys from all deal versions, which avoids running the merge.
    versions = export.unionByName(change_feed.select(*export.columns))
    dimensions = dimensions.balanced_for(cleaning.clean_opportunities(versions))
    return Crm(deals, dimensions, dimensions.enrich(deals, as_of), as_of)


def read_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the deals."""
    return cleaning.clean_opportunities(read_table(spark, data_dir, "opportunities"))


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the accounts."""
    return cleaning.clean_accounts(read_table(spark, data_dir, "accounts"))


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Read and clean the three dimension tables."""
    return _clean_dimensions(partial(read_table, spark, data_dir))


def _nullify_if_closed(deals: DataFrame, columns: Collection[str]) -> DataFrame:
    return deals.withColumns(
        {name: F.expr(f"if(is_closed, NULL, {name})") for name in columns}
    )


def _clean_dimensions(reader: RawReader) -> Dimensions:
    return Dimensions(
        cleaning.clean_sales_teams(reader("sales_teams")),
        cleaning.clean_accounts(reader("accounts")),
        cleaning.clean_products(reader("products")),
    )
