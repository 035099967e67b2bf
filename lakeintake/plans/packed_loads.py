"""Load tables with fine-grained time keys, where a directory per delivery would cause a small-files problem."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeintake.operators.partitions import Partitioning
from lakeintake.plans.switches import VALIDATION_ONLY, LoadSwitches
from lakeintake.plans.table_loads import load_partitioned_entities
from lakeintake.sources.lake import Lake
from lakeintake.sources.packs import TARGET_BYTES, PackingPolicy, PackStore
from lakeintake.sources.typed_tables import GOOD


def load_packed(
    lake: Lake,
    rows: DataFrame,
    source: str,
    entity: str,
    by: Partitioning,
    also_sent: DataFrame | None = None,
    target_bytes: int = TARGET_BYTES,
    switches: LoadSwitches = VALIDATION_ONLY,
) -> None:
    """Load ``rows`` as one delivery per time key, into shared files of about ``target_bytes`` before compression.

    Equivalent to ``load_by_partition``, but the table is packed regardless of its initial delivery count.
    Each delivery has its own work order and fully replaces the stored version, unless its rows are unchanged.
    A ``delivery_key`` in ``also_sent`` with no matching rows is loaded as an empty delivery.
    """
    entity_inputs = {entity: (lambda: rows, by)}
    packing = PackingPolicy(always=True, target_bytes=target_bytes)
    load_partitioned_entities(
        lake,
        source,
        entity_inputs,
        switches=switches,
        packing=packing,
        also_sent=also_sent,
    )


def get_pack_store(lake: Lake, source: str, entity: str) -> PackStore:
    """Return the store that holds an entity's packed deliveries and their index."""
    return PackStore(lake.named_table(source, entity))


def read_packed(
    lake: Lake,
    source: str,
    entity: str,
    delivery_key: str | None = None,
    zone: str = GOOD,
) -> DataFrame:
    """Read one packed delivery, scanning only the files that contain it, or all deliveries if no key is given."""
    pack_store = get_pack_store(lake, source, entity)
    return (
        pack_store.rows(zone)
        if delivery_key is None
        else pack_store.delivery(delivery_key, zone)
    )


def repack(
    lake: Lake, source: str, entity: str, target_bytes: int = TARGET_BYTES
) -> list[str]:
    """Compact an entity's small or mostly superseded files, and return the directories no longer in use."""
    pack_store = get_pack_store(lake, source, entity)
    pack_store.repack(PackingPolicy(target_bytes=target_bytes))
    return pack_store.unused_folders()
