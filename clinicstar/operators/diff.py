"""Compare two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, equal_null, isnull, struct, when


def find_changed_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return the keys of changed rows, with the full rows as ``old`` and ``new`` structs.

    A struct is null if the key is missing on that side. Value comparisons are null-safe.
    """
    columns = new_df.columns
    before = old_df.select(*keys, struct(*columns).alias("old"))
    after = new_df.select(*keys, struct(*columns).alias("new"))
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in columns if name not in ignore
    )
    return before.join(after, list(keys), "full").filter(f"NOT ({is_unchanged})")


def classify_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Classify changed keys as inserted, deleted or updated, listing changed columns for updates."""
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed_columns = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in sorted(set(new_df.columns) - set(ignore))
    ]
    return find_changed_rows(old_df, new_df, [key], ignore).select(
        key,
        change_type.alias("change_type"),
        when(change_type == "updated", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
