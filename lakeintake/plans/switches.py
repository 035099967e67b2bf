"""Flags for the optional steps of the standard load, shared by file and typed-row loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.operators import properties
from lakeintake.sources.tables import Catalog

STEPS = ("validation", "profiling", "archiving", "distribution")


@dataclass(frozen=True)
class LoadSwitches:
    """Flags that control which steps run. A flag set to None falls back to entity and source properties.

    Distribution registers the loaded data with Spark SQL; landing zone records are registered as ``table``.
    With ``entity_rules``, entity properties control file selection, record framing, parsing, cleaning and validation.
    """

    validation: bool | None = True
    profiling: bool | None = True
    archiving: bool | None = True
    distribution: bool | None = True
    table: str = "lake_records"
    entity_rules: bool = False

    def resolved(self, df: DataFrame, catalog: Catalog) -> DataFrame:
        """Add a boolean column for each of ``STEPS``. ``df`` must have ``entity_nid`` and ``source_nid`` columns."""
        flags = {step: getattr(self, step) for step in STEPS}
        df = df.withColumns(
            {
                step: F.lit(enabled)
                for step, enabled in flags.items()
                if enabled is not None
            }
        )
        flag_properties = {
            step: f"enable.{step}" for step, enabled in flags.items() if enabled is None
        }
        return (
            properties.with_flags(df, catalog.properties, **flag_properties)
            if flag_properties
            else df
        )


AS_CONFIGURED = LoadSwitches(
    None, None, None, None, table="configured_records", entity_rules=True
)
VALIDATION_ONLY = LoadSwitches(profiling=False, archiving=False, distribution=False)
