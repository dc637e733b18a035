"""The initial load as lazy DataFrames, for ad hoc queries that do not need a materialized warehouse."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusmart.operators.aggregates import Folds, aggregate_columns
from campusmart.operators.distinct_sets import member_words
from campusmart.plans.warehouse.dimensions import member_ids, stage_dimension_rows
from campusmart.plans.warehouse.extracts import FullExtract
from campusmart.plans.warehouse.facts import Facts, Measured
from campusmart.plans.warehouse.model import DIMENSIONS, MASTER_TABLES, StarSchema
from campusmart.session import fits_broadcast


@dataclass(frozen=True)
class VirtualStar:
    """Unmaterialized dimensions and grade fact table. Dimensions listed in ``keys_only`` have no attribute columns."""

    extract: FullExtract
    keys_only: Collection[str] = ()
    _planned: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        if name == "fact_kelulusan":
            return Facts(self.extract, self).grades()
        if name not in self._planned:
            self._planned[name] = self._dimension(name)
        return self._planned[name]

    def _dimension(self, name: str) -> DataFrame:
        natural_keys = member_ids(name, self.extract)
        staged_df = (
            natural_keys
            if name in self.keys_only
            else stage_dimension_rows(name, self.extract, self)
        )
        dimension_df = DIMENSIONS[name].first_load(staged_df, natural_keys)
        # Spark overestimates the size of a plan with a join, but these dimensions have only their master table's rows.
        has_join = name in ("dim_prodi", "dim_demografi_ekonomi")
        return (
            F.broadcast(dimension_df)
            if has_join and fits_broadcast(self.extract.sources[MASTER_TABLES[name]])
            else dimension_df
        )


def grade_totals(
    star: StarSchema, grain: Sequence[str], add_measures: Measured, aggregations: Folds
) -> DataFrame:
    """Aggregate the grade facts by ``grain``. A ``VirtualStar`` skips building them and may return partial aggregates."""
    if isinstance(star, VirtualStar):
        return Facts(star.extract, star).grade_totals(grain, add_measures, aggregations)
    return aggregate_columns(add_measures(star["fact_kelulusan"]), grain, aggregations)


def aggregate_with_student_bitmaps(
    star: StarSchema, grain: Sequence[str], add_measures: Measured, aggregations: Folds
) -> DataFrame:
    """Aggregate the grade facts by non-student keys, with each group's students as bitmaps (see ``member_words``)."""
    if isinstance(star, VirtualStar):
        measures_df = grade_totals(
            star, [*grain, "sk_mahasiswa"], add_measures, aggregations
        )
    else:
        measures_df = add_measures(star["fact_kelulusan"])
    return member_words(measures_df, grain, "sk_mahasiswa", aggregations)
