"""Steps shared by all loads of landed files: work orders, quarantine, reject logs, archiving and profiling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.operators import portions, profiling, records
from lakeintake.operators.joins import lookup_join
from lakeintake.plans import reject_logs
from lakeintake.plans.switches import LoadSwitches
from lakeintake.runtime import run_in_parallel, materialize, materialize_with_metric
from lakeintake.schemas import DELIVERY_KEY_COLUMNS
from lakeintake.sources.lake import Lake, new_run_id, now_millis
from lakeintake.sources.tables import Catalog

# Takes the pending deliveries and returns (classified lines with ``field_values``, work orders with ``load_status``).
RecordValidator = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


class StandardLoad(ABC):
    """A single load run. Side outputs are written under its ``id`` and are committed once its work orders finish."""

    def __init__(
        self,
        lake: Lake,
        catalog: Catalog,
        switches: LoadSwitches,
        max_fields: int | None = None,
    ) -> None:
        self.id = new_run_id()
        self._lake = lake
        self._catalog = catalog
        self._switches = switches
        self._max_fields = max_fields

    def run(self, deliveries: DataFrame, validator: RecordValidator) -> None:
        """Load the ``deliveries`` that are new or whose ``content_digest`` has changed since their last load."""
        started_at = now_millis()
        pending_stats = F.expr("struct(count(*), count(last_state) > 0)")
        pending, (pending_count, any_reloaded) = materialize_with_metric(
            self._lake.changed(deliveries), pending_stats
        )
        if not pending_count:
            return
        with self._lake.attempting(pending, started_at):
            classified, orders = validator(pending)
            orders = self._store(materialize(classified), orders, any_reloaded)
        self._lake.record(orders.withColumn("run_id", F.lit(self.id)), started_at)

    @abstractmethod
    def _store_records(
        self, valid_records: DataFrame, orders: DataFrame, any_reloaded: bool
    ) -> None:
        """Replace all stored records for ``orders``, including rejected orders, with ``valid_records``."""

    def _store(
        self, classified: DataFrame, orders: DataFrame, any_reloaded: bool
    ) -> DataFrame:
        """Write the records and all side outputs in parallel, and return ``orders`` with their record counts."""
        lake, switches = self._lake, self._switches
        lines = classified.drop("field_values")
        counts = classified.groupBy(*DELIVERY_KEY_COLUMNS).agg(
            F.count("*").alias("record_count"), *records.class_count_aggregates()
        )
        orders_with_counts = materialize(
            orders.join(counts, DELIVERY_KEY_COLUMNS, "left").fillna(0, counts.columns)
        )

        def write_profiles() -> None:
            layouts = records.get_entity_layouts(
                self._catalog.fields, orders, self._max_fields
            )
            rows_to_profile = self._where("profiling", classified, orders)
            profiles = portions.apply_per_delivery(
                rows_to_profile,
                lambda batch: profiling.field_profiles(records.cells(batch, layouts)),
            )
            profiles.write.parquet(self._place("profiles"))

        rejected = lines.where(records.is_rejected())
        steps = [
            (
                True,
                lambda: self._store_records(
                    classified.where("record_class = 'good'"),
                    orders_with_counts,
                    any_reloaded,
                ),
            ),
            (
                self._may_reject,
                lambda: reject_logs.write(lake, rejected, orders_with_counts),
            ),
            (
                any_reloaded,
                lambda: reject_logs.truncate_stale_logs(
                    lake, orders_with_counts.where("last_state IS NOT NULL")
                ),
            ),
            (
                self._may_reject,
                lambda: rejected.write.parquet(self._place("quarantine")),
            ),
            (switches.profiling, write_profiles),
            (
                switches.archiving,
                lambda: self._where("archiving", lines, orders).write.parquet(
                    self._place("archive")
                ),
            ),
        ]
        run_in_parallel(
            lake.spark, *[step for switch, step in steps if switch is not False]
        )
        return orders_with_counts

    @property
    def _may_reject(self) -> bool:
        return self._switches.validation is not False

    def _where(
        self, step: str, df: DataFrame, orders: DataFrame, is_on: bool = True
    ) -> DataFrame:
        """Filter ``df`` to the deliveries that have ``step`` enabled, or disabled if ``is_on`` is False."""
        if (switch := getattr(self._switches, step)) is not None:
            return df.where(F.lit(switch == is_on))
        return lookup_join(
            df, orders.where(F.col(step) == is_on), DELIVERY_KEY_COLUMNS, "left_semi"
        )

    def _place(self, output_name: str) -> str:
        return f"{self._lake.path(output_name)}/run_id={self.id}"
