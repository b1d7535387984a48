"""Masking of sensitive columns for non-admin roles.

Masks are applied at read time. Stored files are unmasked and need their own access controls.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from axlehouse.functions.sql_text import literal, quoted

ADMIN = "accountadmin"
ANALYST = "analyst"

# Fixed mask for each sensitive column, applied regardless of value length and also to nulls.
IDENTIFIER_MASKS = {"vin": "************", "registration_no": "******"}


def is_admin(role: str | None) -> bool:
    """Return whether ``role`` is the admin role, ignoring case. ``None`` is not an admin."""
    return role is not None and role.lower() == ADMIN


def masked_select_exprs(
    columns: Iterable[str],
    role: str | None,
    masks: Mapping[str, str] = IDENTIFIER_MASKS,
) -> list[str]:
    """Build the SQL select expressions for ``columns``, masked as required for ``role``."""
    active_masks = {} if is_admin(role) else masks
    return [
        (
            f"{literal(active_masks[name])} AS {quoted(name)}"
            if name in active_masks
            else quoted(name)
        )
        for name in columns
    ]


def mask_for_role(
    df: DataFrame, role: str | None, masks: Mapping[str, str] = IDENTIFIER_MASKS
) -> DataFrame:
    """Mask ``df`` for ``role``. Downstream filters and joins see only the masked values."""
    return df.selectExpr(*masked_select_exprs(df.columns, role, masks))
