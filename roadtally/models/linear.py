"""Linear models that are fitted with Spark ML and then scored as plain column expressions."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Model weights are sent to every task. Exceeding this limit raises an error rather than dropping features.
MAX_FEATURES = 1_000_000


def _map_literal(entries: Mapping[str, float], value_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(entries)), f"MAP<STRING, {value_type}>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    )


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each named feature."""

    intercept: float
    weights: Mapping[str, float]

    def apply(self, features: Mapping[str, Column]) -> Column:
        terms = (
            weight * features[name].cast("double")
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def apply_sparse(self, features: Column) -> Column:
        """Return the prediction for an array of (`name`, `value`) structs. Unseen features are ignored."""
        weights = _map_literal(self.weights, "DOUBLE")
        return self.intercept + _array_sum(
            F.transform(
                features, lambda feature: weights[feature["name"]] * feature["value"]
            )
        )


def _fit(
    estimator: Estimator,
    df: DataFrame,
    feature_names: Sequence[str],
    vector: Column,
    label: Column,
    weight: Column,
) -> LinearModel:
    examples = df.select(vector, label.cast("double"), weight.cast("double")).toDF(
        "features", "label", "weight"
    )
    model = estimator.fit(examples)
    return LinearModel(
        model.intercept,
        dict(zip(feature_names, map(float, model.coefficients.toArray()))),
    )


def _sparse_vector(features: Column, feature_names: Sequence[str]) -> Column:
    """Build a sparse vector over the sorted `feature_names`. JSON is the only way to do so without a Python UDF."""
    index_by_name = _map_literal(
        {name: index for index, name in enumerate(feature_names)}, "INT"
    )
    row_feature_names = F.array_distinct(features["name"])

    def sum_values(name: Column) -> Column:
        return _array_sum(
            F.filter(features, lambda feature: feature["name"] == name)["value"]
        )

    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(len(feature_names)).alias("size"),
        F.transform(
            F.sort_array(row_feature_names), lambda name: index_by_name[name]
        ).alias("indices"),
        F.transform(F.sort_array(row_feature_names), sum_values).alias("values"),
    )
    return F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]


def fit_least_squares(
    df: DataFrame, features: Column, label: Column, weight: Column
) -> LinearModel:
    """Fit a linear regression on `features`, an array of (`name`, `value`) structs. Duplicate names are summed.

    A small ridge penalty keeps the fit solvable when features are constant or collinear.
    """
    name_rows = (
        df.select(F.explode(features["name"]).alias("name"))
        .distinct()
        .take(MAX_FEATURES + 1)
    )
    if len(name_rows) > MAX_FEATURES:
        raise ValueError(f"a model may have {MAX_FEATURES} features at most")
    if not name_rows:
        return LinearModel(df.agg(F.sum(label * weight) / F.sum(weight)).first()[0], {})
    feature_names = sorted(row["name"] for row in name_rows)
    estimator = LinearRegression(weightCol="weight", regParam=1e-5)
    vector = _sparse_vector(F.col("listed"), feature_names)
    return _fit(
        estimator,
        df.withColumn("listed", features),
        feature_names,
        vector,
        label,
        weight,
    )


def fit_log_odds(
    df: DataFrame, features: Mapping[str, Column], label: Column, weight: Column
) -> LinearModel:
    """Fit a logistic regression.

    The solver uses a line search. Iteratively reweighted least squares would take fewer passes, but it
    diverges when each row represents thousands of examples.
    """
    estimator = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5)
    values = F.array(*(feature.cast("double") for feature in features.values()))
    return _fit(estimator, df, list(features), array_to_vector(values), label, weight)
