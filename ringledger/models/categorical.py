"""Regression on high-cardinality categorical features, such as services or operators.

Each level is target-encoded as an *effect*: the difference between its mean label and the global
mean, shrunk towards zero for levels with few examples. A generalised linear model is then fitted
to the effects. Effects are stored in tables and joined, so neither training nor scoring collects
the levels on one node, and unseen levels get an effect of zero. Each feature has its own lookup
table, so low-cardinality features are broadcast regardless of the cardinality of the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.schemas import DOUBLE, LONG, TEXT, columns, extend_schema
from ringledger.session import run_concurrently
from ringledger.sources.frames import create_literal_df
from ringledger.sources.tables import LabelPartitionedTable
from ringledger.sources.warehouse import Warehouse
from ringledger.sources.workspace import ScratchSpace

_NUM_FOLDS = 5
_EFFECTS_SCHEMA = columns(feature=TEXT, level=LONG, effect=DOUBLE)
_FOLD_EFFECTS_SCHEMA = extend_schema(
    _EFFECTS_SCHEMA, fold=LONG, effect_without_fold=DOUBLE
)
_LINK_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "gaussian": lambda mean: mean,
    "binomial": lambda mean: F.log(mean / (1 - mean)),
}
# Minimal L2 regularisation to keep the coefficients well defined when features are collinear.
_RIDGE_PENALTY = 1e-6


def category(*cols: Column | str) -> Column:
    """Hash each combination of values in ``cols``, including nulls, to a categorical level."""
    return F.xxhash64(*cols)


@dataclass(frozen=True)
class CategoricalModel:
    """Training configuration and storage location of a target-encoded model.

    Attributes:
        name: Prefix of the model's two directories in the warehouse.
        features: Names of columns created with :func:`category`.
        family: 'binomial' for a probability, 'gaussian' for a continuous value.
        smoothing: Prior weight. A level with this many examples gets half of its observed effect.
        anchors: Two plausible labels added to the training data as pseudo-observations, so that an
            empty or single-class training set still gives a finite model.
    """

    name: str
    features: tuple[str, ...]
    family: str
    smoothing: float
    anchors: tuple[float, float] = (0.0, 1.0)

    def train(
        self, train_df: DataFrame, label: Column, id_col: str, warehouse: Warehouse
    ) -> None:
        """Fit the model and save it to the warehouse. ``train_df`` is scanned three times.

        The coefficients are fitted to out-of-fold effects to prevent target leakage. Otherwise rare
        levels, whose effect mostly reflects their own labels, would appear far too predictive.
        """
        fold = F.pmod(F.xxhash64(id_col), F.lit(_NUM_FOLDS)).alias("fold")
        train_df = train_df.select(
            *self.features, fold, label.cast("double").alias("label")
        )
        label_sum, row_count = train_df.agg(
            F.zeroifnull(F.sum("label")), F.count("*")
        ).first()
        global_mean = (label_sum + sum(self.anchors)) / (row_count + len(self.anchors))
        anchors_df = create_literal_df(
            warehouse.spark,
            columns(label=DOUBLE),
            [{"label": value} for value in self.anchors],
        )
        with ScratchSpace(warehouse.spark) as scratch:
            effects_table = LabelPartitionedTable(
                warehouse.spark, scratch.new_path(), _FOLD_EFFECTS_SCHEMA, "feature"
            )
            effects_table.append(self._measure_effects(train_df, global_mean))
            augmented_df = train_df.unionByName(anchors_df, allowMissingColumns=True)
            encoded_df = self._encode(
                augmented_df, effects_table, "effect_without_fold", "fold"
            )
            regression = GeneralizedLinearRegression(
                family=self.family, regParam=_RIDGE_PENALTY
            )
            model = regression.fit(
                scratch.table(encoded_df.select("features", "label"))
            )
            run_concurrently(
                warehouse.spark,
                lambda: model.write().overwrite().save(self._weights_path(warehouse)),
                lambda: self._effects_table(warehouse).overwrite(
                    effects_table.read().dropDuplicates(["feature", "level"])
                ),
            )

    def score(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Load the saved model and add a ``prediction`` column."""
        model = GeneralizedLinearRegressionModel.load(self._weights_path(warehouse))
        return model.transform(
            self._encode(df, self._effects_table(warehouse), "effect")
        ).drop("features")

    def _measure_effects(self, train_df: DataFrame, global_mean: float) -> DataFrame:
        link = _LINK_FUNCTIONS[self.family]

        def smoothed_effect(label_sum: Column, row_count: Column) -> Column:
            return link(
                (label_sum + self.smoothing * global_mean)
                / (row_count + self.smoothing)
            ) - link(F.lit(global_mean))

        level_window = Window.partitionBy("feature", "level")
        label_sum = F.sum("total").over(level_window)
        row_count = F.sum("count").over(level_window)
        return (
            train_df.unpivot(["fold", "label"], list(self.features), "feature", "level")
            .groupBy("feature", "level", "fold")
            .agg(F.sum("label").alias("total"), F.count("*").alias("count"))
            .select(
                "feature",
                "level",
                "fold",
                smoothed_effect(label_sum, row_count).alias("effect"),
                smoothed_effect(
                    label_sum - F.col("total"), row_count - F.col("count")
                ).alias("effect_without_fold"),
            )
        )

    def _encode(
        self,
        df: DataFrame,
        effects_table: LabelPartitionedTable,
        effect_col: str,
        *extra_join_keys: str,
    ) -> DataFrame:
        encoded_cols = [f"{feature}_effect" for feature in self.features]
        for feature, encoded_col in zip(self.features, encoded_cols, strict=True):
            lookup_df = effects_table.read_part(feature).selectExpr(
                f"level AS {feature}",
                *extra_join_keys,
                f"{effect_col} AS {encoded_col}",
            )
            df = df.join(lookup_df, [feature, *extra_join_keys], "left")
        return df.withColumn(
            "features", array_to_vector(F.array(*map(F.zeroifnull, encoded_cols)))
        ).drop(*encoded_cols)

    def _effects_table(self, warehouse: Warehouse) -> LabelPartitionedTable:
        return LabelPartitionedTable(
            warehouse.spark,
            warehouse.path(f"{self.name}_effects"),
            _EFFECTS_SCHEMA,
            "feature",
        )

    def _weights_path(self, warehouse: Warehouse) -> str:
        return warehouse.path(f"{self.name}_weights")
