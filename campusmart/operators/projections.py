"""Projections that prepare a DataFrame for a target table schema."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``renames`` (old name to new name), then select and cast exactly the schema's columns, in order."""
    renamed = df.withColumnsRenamed(dict(renames)) if renames else df
    return renamed.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls in each of the given columns with its default value."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def add_load_metadata(
    df: DataFrame, timestamp_col: str, run_time: datetime, **constants: Any
) -> DataFrame:
    """Add the run's wall-clock timestamp, independent of the session time zone, and any constant columns."""
    timestamp = F.lit(run_time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    return df.withColumns(
        {timestamp_col: timestamp}
        | {name: F.lit(value) for name, value in constants.items()}
    )
