"""Generate temporary column names that do not collide with the caller's columns."""

from pyspark.sql import DataFrame


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column in ``dfs``, ignoring case."""
    existing_columns = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_columns:
        name += "_"
    return name
