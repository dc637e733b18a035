"""Integrity checks for the stored star schema, since Parquet does not enforce constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.operators.constraints import Constraints, audit_tables
from campusmart.operators.merges import IS_CURRENT
from campusmart.plans.warehouse.model import DIMENSIONS, StarSchema
from campusmart.schemas import WAREHOUSE_SCHEMAS


def audit_star(star: StarSchema) -> DataFrame:
    """Return one row per check with its ``violations`` count. All counts are 0 after a completed load.

    Checks that primary keys are unique, each member has one current row, and every foreign key references a current
    dimension row. Facts fail the last check while they lag the student dimension, causing KPI 4 to miss students.
    """
    dimension_by_key = {scd.surrogate: name for name, scd in DIMENSIONS.items()}
    tables, constraints = {}, {}
    for name, table_schema in WAREHOUSE_SCHEMAS.items():
        primary_key, *other_columns = table_schema.names
        tables[name], unique_keys = star[name], {"primary_key": [primary_key]}
        if name in DIMENSIONS:
            is_current = (
                F.col(IS_CURRENT) == 1 if IS_CURRENT in other_columns else F.lit(True)
            )
            natural_key = DIMENSIONS[name].key
            current_keys = {
                "current_key": F.when(is_current, F.col(primary_key)),
                natural_key: F.when(is_current, F.col(natural_key)),
            }
            tables[name], unique_keys["one_current_row"] = tables[name].withColumns(
                current_keys
            ), [natural_key]
        foreign_keys = {
            key: (dimension_by_key[key], "current_key")
            for key in other_columns
            if key in dimension_by_key
        }
        constraints[name] = Constraints(references=foreign_keys, unique=unique_keys)
    return audit_tables(tables, constraints).select(
        "table_name", "column_name", "rule", "violations"
    )
