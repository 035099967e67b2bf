"""Roles and the permission bits in their access masks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Permissions in access mask bit order, starting at bit 0. Spellings match those in stored roles.
PERMISSIONS = (
    "VIEW_DISCOVERY",
    "EDIT_DISCOVERY",
    "VIEW_SECURITY",
    "ADD_USER",
    "EDIT_USER",
    "ADD_GROUP",
    "EDIT_GROUP",
    "VIEW_DATASOURCE",
    "EDIT_DATASOURCE",
    "ADD_DATASOURCE",
    "VIEW_PREPARE",
    "VIEW_ADMINISTRATION",
    "VIEW_PUBLISH",
    "CONFIGURE_PUBLISH",
    "RUN_PUBLISH",
    "ADD_PUBLISH_TARGET",
    "VIEW_REPORTS",
    "ACCESS_OPERATIONAL_REPORTS",
    "ACCESS_GOVERNANCE_REPORTS",
    "ACCESS_SECURITY_REPORTS",
    "ACCESS_CUSROM_REPORTS",
    "MODIFY_OBFUSCATION",
    "ACCESS_POLICY_SYNC",
    "ADD_SOURCE_CONNECTION",
    "EDIT_LEVEL_CONTROL",
    "ACCESS_WORKFLOW_SCHEDULER",
    "EXECUTE_WORKFLOWS",
    "DESIGN_EDIT_WORKFLOW_SCHEDULES",
    "APPEND_DATA_PARTITION",
    "OVERWRITE_DATA_PARTITION",
)


def build_access_mask(*permissions: str) -> int:
    """Build the access mask that grants exactly ``permissions``."""
    return sum(1 << PERMISSIONS.index(permission) for permission in set(permissions))


ANALYST_MASK = build_access_mask(
    "VIEW_DISCOVERY", "VIEW_PUBLISH", "VIEW_REPORTS", "ACCESS_OPERATIONAL_REPORTS"
)
UNLIMITED_MASK = (1 << 63) - 1


def decode(roles: DataFrame) -> DataFrame:
    """Return one ``(role_name, bit_no, permission)`` row per known permission bit set in a role's ``access_mask``."""
    permission_bits = F.posexplode(F.lit(list(PERMISSIONS))).alias(
        "bit_no", "permission"
    )
    return (
        roles.select("role_name", "access_mask", permission_bits)
        .where("getbit(access_mask, bit_no) = 1")
        .drop("access_mask")
    )


def apply_grants(
    roles: DataFrame, grants: DataFrame, new_roles: DataFrame | None = None
) -> DataFrame:
    """Apply ``(role_name, granted_mask)`` grants and return every role with its ``old_mask`` and new ``access_mask``.

    Masks are combined with bitwise OR, so grants are idempotent. Adding an existing role is also a no-op.
    """
    if new_roles is not None:
        roles = roles.unionByName(new_roles.join(roles, "role_name", "left_anti"))
    granted_masks = grants.groupBy("role_name").agg(
        F.bit_or("granted_mask").alias("granted_mask")
    )
    return (
        roles.join(granted_masks, "role_name", "left")
        .selectExpr(
            "role_name",
            "access_mask AS old_mask",
            "access_mask | coalesce(granted_mask, 0) AS access_mask",
        )
        .withColumn("changed", F.col("access_mask") != F.col("old_mask"))
    )
