"""An additive model: a baseline per complaint type, plus an effect for each intake feature.

The effects are estimated independently from the baseline residuals. This takes a single pass over
the data, regardless of the number of features. An unseen feature level has no effect.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.lookups import Lookup
from civiclake.operators.reshaping import explode_variants
from civiclake.schemas import DISTRICT

# Features available when a request is created, in addition to its complaint type.
INTAKE_FEATURES = (DISTRICT, "descriptor", "created_is_weekend")


@dataclass(frozen=True)
class AdditiveScore:
    """A fitted model. `bases` has a `score` per type; `default` is the fallback for unseen types."""

    bases: Lookup
    default: float
    effects: Lookup

    @classmethod
    def fit(
        cls, training: DataFrame, baselines: DataFrame, effect_expr: Column
    ) -> "AdditiveScore | None":
        """Fit the effects on top of `baselines`, whose row for the null type holds the default.

        `effect_expr` aggregates the training rows of one level, each with its baseline `score`.
        Returns None if there is no training data.
        """
        baseline_lookup = Lookup(baselines, ["complaint_type"])
        default_row = baseline_lookup.table.filter(
            F.col("complaint_type").isNull()
        ).first()
        if default_row is None:
            return None
        levels = explode_variants(
            {"level": _feature_level(feature)} for feature in INTAKE_FEATURES
        )
        by_level = baseline_lookup.join(training).select("*", levels).groupBy("level")
        effects = by_level.agg(effect_expr.alias("effect"))
        return cls(baseline_lookup, default_row.score, Lookup(effects, ["level"]))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `score` to Silver rows."""
        scored = self.bases.join(df, "left").fillna({"score": self.default})
        for feature in INTAKE_FEATURES:
            scored = self.effects.join(
                scored.withColumn("level", _feature_level(feature)), "left"
            )
            score = F.col("score") + F.coalesce("effect", F.lit(0.0))
            scored = scored.select(*df.columns, score.alias("score"))
        return scored


def _feature_level(feature: str) -> Column:
    return F.concat_ws("=", F.lit(feature), F.col(feature).cast("string"))
