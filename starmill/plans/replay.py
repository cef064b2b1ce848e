"""The whole warehouse rebuilt from landed history in one set-based pass.

Loading 500 daily batches one after another would run 500 small jobs; here
every batch is standardized, applied to the dimensions and loaded into the
fact at once, with each batch still seeing exactly the state it would have
seen in a day-by-day run (dimension versions carry the date they became
visible).  The results equal those of the incremental jobs run in batch
order.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import session
from starmill.functions.dates import file_date
from starmill.model import (
    CALENDAR_END,
    CALENDAR_START,
    CUSTOMER_DATASET,
    CUSTOMER_DIMENSION,
    PRODUCT_DATASET,
    PRODUCT_DIMENSION,
    SALES_DATASET,
    SALES_FACT,
)
from starmill.operators import facts as fx
from starmill.operators.calendar import date_dimension
from starmill.operators.scd2 import Scd2Result, apply_batches, stage_versions
from starmill.operators.standardize import standardize
from starmill.sources.files import read_landed


def run_clock() -> dt.datetime:
    """Load time stamped on rows written by one run (UTC, whole seconds)."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


class WarehouseReplay:
    """Lazily built Silver and Gold state of every landed batch."""

    def __init__(self, spark: SparkSession, folder: str, now: dt.datetime | None = None):
        self.spark = session.configure(spark)
        self.folder = folder
        self.now = now or run_clock()

    # Landing and Silver -------------------------------------------------
    @cached_property
    def sales_raw(self) -> DataFrame:
        return read_landed(self.spark, self.folder, "sales_txn_raw")

    @cached_property
    def customer_raw(self) -> DataFrame:
        return read_landed(self.spark, self.folder, "customer_master_raw")

    @cached_property
    def product_raw(self) -> DataFrame:
        return read_landed(self.spark, self.folder, "product_master_raw")

    @cached_property
    def silver_sales(self) -> DataFrame:
        return standardize(self.sales_raw, SALES_DATASET, F.col("source_file"), self.now)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return standardize(self.customer_raw, CUSTOMER_DATASET, F.col("source_file"), self.now)

    @cached_property
    def silver_products(self) -> DataFrame:
        return standardize(self.product_raw, PRODUCT_DATASET, F.col("source_file"), self.now)

    # Gold ----------------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return date_dimension(self.spark, CALENDAR_START, CALENDAR_END)

    @cached_property
    def staged_customers(self) -> DataFrame:
        return stage_versions(self.silver_customers, CUSTOMER_DIMENSION, file_date("batch_id"))

    @cached_property
    def staged_products(self) -> DataFrame:
        return stage_versions(self.silver_products, PRODUCT_DIMENSION, file_date("batch_id"))

    @cached_property
    def customer(self) -> Scd2Result:
        return apply_batches(
            self.staged_customers, CUSTOMER_DIMENSION, F.col("batch_id"), file_date("batch_id"),
            tie_break=CUSTOMER_DIMENSION.tie_break_columns,
        )

    @cached_property
    def product(self) -> Scd2Result:
        return apply_batches(
            self.staged_products, PRODUCT_DIMENSION, F.col("batch_id"), file_date("batch_id"),
            tie_break=PRODUCT_DIMENSION.tie_break_columns,
        )

    def _chains(self, as_loaded: bool) -> dict[str, DataFrame]:
        results = {"customer": self.customer, "product": self.product}
        chains = {}
        for lookup in SALES_FACT.dimensions:
            source = results[lookup.name].versions if as_loaded else results[lookup.name].dimension
            chains[lookup.name] = fx.version_chain(source, lookup)
        return chains

    @cached_property
    def load_chains(self) -> dict[str, DataFrame]:
        """Dimension versions with the dates they became visible."""
        return self._chains(True)

    @cached_property
    def final_chains(self) -> dict[str, DataFrame]:
        """Dimensions as stored after the last master batch."""
        return self._chains(False)

    @cached_property
    def all_loads(self) -> DataFrame:
        """Every batch's load of every transaction, keyed as of its file date."""
        loads = fx.batch_loads(self.silver_sales, SALES_FACT, F.col("batch_id"), file_date("batch_id"))
        return fx.key_rows(loads.drop("transaction_hash"), self.members, SALES_FACT, fx.as_loaded)

    @cached_property
    def keyed_loads(self) -> DataFrame:
        """``all_loads`` evaluated once, for jobs that read them several times."""
        return session.materialize(self.all_loads)

    @cached_property
    def members(self) -> dict[str, DataFrame]:
        """Every member's versions in one row; stored, so that joins know their size."""
        return {name: session.materialize(fx.member_versions(chain)) for name, chain in self.load_chains.items()}

    def described_members(self, attributes: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """``members`` with attributes of every version (see ``describe_versions``)."""
        chains = {d.name: fx.describe_versions(self.load_chains[d.name], attributes[d.name], d) for d in SALES_FACT.dimensions}
        return {name: session.materialize(fx.member_versions(chain)) for name, chain in chains.items()}

    def latest_rows(self, *known: fx.KnownOn | None, members: dict[str, DataFrame] | None = None) -> DataFrame:
        """Per transaction, the row of the latest batch, keyed as of the dates ``known`` (see ``key_rows``)."""
        latest = fx.latest_batch_rows(self.silver_sales, SALES_FACT, file_date("batch_id"))
        return fx.key_rows(latest, members or self.members, SALES_FACT, *known)

    @cached_property
    def loaded_rows(self) -> DataFrame:
        """The latest row of each transaction, keyed as of the day its batch was loaded."""
        return self.latest_rows(fx.as_loaded)

    def store_loaded_rows(self) -> None:
        """Evaluate ``loaded_rows`` once, for jobs that need both the fact and the bridge.

        The hash is left out and made anew: it takes more room than all else.
        """
        stored = session.materialize(self.loaded_rows.drop("transaction_hash"))
        self.loaded_rows = fx.with_transaction_hash(stored, SALES_FACT)

    @cached_property
    def late_rows(self) -> DataFrame:
        """The latest row of each transaction that missed a key when it was loaded."""
        return session.materialize(self.loaded_rows.where("needs_resolution"))

    @cached_property
    def repaired(self) -> DataFrame:
        """The rows of ``fact`` that missed a key when they were loaded; repair changes no others."""
        rows = self.late_rows.drop("transaction_hash", "needs_resolution", "date_key", *[d.surrogate_key for d in SALES_FACT.dimensions])
        return fx.project_fact(fx.key_rows(rows, self.members, SALES_FACT, fx.as_loaded, None), SALES_FACT, self.now)

    @cached_property
    def unresolved(self) -> DataFrame:
        """The rows of ``fact`` that still miss a key."""
        return self.repaired.where("needs_resolution")

    @cached_property
    def late_loads(self) -> DataFrame:
        """All loads of the transactions whose latest load missed a key; only they are in the bridge."""
        silver = fx.loads_of(self.silver_sales, self.late_rows, SALES_FACT)
        loads = fx.batch_loads(silver, SALES_FACT, F.col("batch_id"), file_date("batch_id"))
        return session.materialize(fx.key_batch_loads(loads, self.load_chains, SALES_FACT))

    @cached_property
    def fact_loaded(self) -> DataFrame:
        """The fact after every sales batch loaded, before late-key repair."""
        return fx.project_fact(self.loaded_rows, SALES_FACT, self.now)

    @cached_property
    def bridge_loaded(self) -> DataFrame:
        """The bridge after every sales batch loaded, before late-key repair."""
        return fx.bridge_history(self.late_loads, SALES_FACT, self.now)

    @cached_property
    def stored_bridge(self) -> DataFrame:
        """The loaded bridge evaluated once: repair reads it several times."""
        return session.materialize(self.bridge_loaded)

    @cached_property
    def resolution(self) -> fx.Resolution:
        return fx.resolve(self.fact_loaded, self.stored_bridge, self.final_chains, SALES_FACT, self.now)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact after loading and late-key repair against the final dimensions.

        Equal to patching the loaded fact through the bridge (see
        :meth:`resolution`), but computed straight from the latest loads, so
        reports on the fact do not need the bridge.
        """
        return fx.project_fact(self.latest_rows(fx.as_loaded, None), SALES_FACT, self.now)

    @cached_property
    def bridge(self) -> DataFrame:
        return self.resolution.bridge
