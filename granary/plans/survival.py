"""Model-ready passenger features, with all statistics learned from the training rows."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.features import stratified_split
from granary.operators.stats import exact_quantiles, mode, present
from granary.session import run_folder
from granary.sources.tables import read_table

FILLED_BY_MEDIAN = ["age", "fare"]
SCALED = ["age", "fare", "sibsp", "parch"]
CODED = ["sex", "embarked"]


@dataclass
class FeatureModel:
    """What the training rows taught: fill values, means, deviations and the order of categories."""

    fills: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    deviations: dict = field(default_factory=dict)
    categories: dict = field(default_factory=dict)

    def filled(self, column: str) -> Column:
        value = F.col(column)
        known = F.when(present(value), value) if column in SCALED else value
        return F.coalesce(known, F.lit(self.fills.get(column)))

    def transform(self, rows: DataFrame, *keep: str) -> DataFrame:
        """The features of any rows, new ones too, after the columns to ``keep``.

        A category that the training rows lack becomes null, and so does a column of which
        they had no known value.
        """
        scaled = [((self.filled(c) - F.lit(self.means[c])) / F.lit(self.deviations[c] or 1.0)).cast("double").alias(c) for c in SCALED]
        coded = []
        for column in CODED:
            place = F.array_position(F.array(*map(F.lit, self.categories[column])).cast("array<string>"), self.filled(column))
            coded.append(F.when(place > 0, place - 1).cast("int").alias(column))
        return rows.select(*keep, *scaled, *coded)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one line of JSON to the folder ``path``."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        return cls(**json.loads(spark.read.text(path).first()[0]))


def learn(train: DataFrame) -> FeatureModel:
    """Fit a model: medians and the most frequent port first, then statistics of the filled columns."""
    medians = exact_quantiles(train, FILLED_BY_MEDIAN, [0.5])
    model = FeatureModel(fills={c: medians[c][0] for c in FILLED_BY_MEDIAN} | {"embarked": mode(train, "embarked")})
    found = train.agg(
        *(F.avg(model.filled(c)).alias(f"mean_{c}") for c in SCALED), *(F.stddev_pop(model.filled(c)).alias(f"deviation_{c}") for c in SCALED),
        *(F.sort_array(F.collect_set(model.filled(c))).alias(c) for c in CODED)).first()
    model.means = {c: found[f"mean_{c}"] for c in SCALED}
    model.deviations = {c: found[f"deviation_{c}"] for c in SCALED}
    model.categories = {c: found[c] for c in CODED}
    return model


def survival_feature_table(spark: SparkSession, folder: str, test: float = 0.3, seed: int = 42, path: str | None = None) -> DataFrame:
    """Training and test features of all passengers.

    The features are written under ``path`` by split, and what was learned beside them in
    ``path``/model, where ``FeatureModel.load`` finds it for new rows. By default ``path`` is a
    new folder.
    """
    path = path or run_folder(spark, "survival_features")
    columns = ["passenger_id", "survived", *SCALED, *CODED]
    rows = stratified_split(read_table(spark, folder, "passengers").select(*columns), "survived", "passenger_id", test, seed)
    model = learn(rows.where("split = 'train'"))
    model.save(spark, f"{path}/model")
    model.transform(rows, "passenger_id", "split", "survived").write.partitionBy("split").parquet(f"{path}/features")
    return spark.read.parquet(f"{path}/features").select("passenger_id", "split", "survived", *SCALED, *CODED)
