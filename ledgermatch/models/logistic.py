"""Logistic regression on low-cardinality features, fitted on pre-aggregated counts.

One aggregation reduces any number of examples to a weighted table of distinct feature patterns,
whose size is bounded by the feature cardinalities. Fitting on that table is equivalent to fitting
on the examples, and the optimizer never has to rescan them.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.expressions import aggregate, union_all
from ledgermatch.sources.files import read_report, write_report
from ledgermatch.sources.versions import VersionedFolder
from ledgermatch.sources.workspace import materialize

NUM_HASHED_FEATURES = 1 << 13
REG_PARAM = 1e-5

# Task completion order affects the coefficients' last digits, so round them for reproducibility.
DECIMALS = 3

MODEL_FILE = "model.json"
MODEL_SCHEMA = {"intercept": "double", "weights": "array<double>"}


def _encode(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Hash feature columns into a vector. Strings and booleans are categorical; numbers are not."""
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.transform(df)


def _feature_exprs(features: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in features.items()]


def train(
    examples: DataFrame, features: Mapping[str, str], label_expr: str, path: str
) -> None:
    """Fit a model that predicts the boolean `label_expr`, and publish it at `path`."""
    spark = examples.sparkSession
    labelled = examples.selectExpr(
        *_feature_exprs(features), f"double({label_expr}) AS label"
    )
    patterns = aggregate(labelled, labelled.columns, "double(count(*)) AS weight")
    # A 0.5 pseudocount per class keeps the fit defined if a class is absent or the input is empty.
    prior = spark.sql("SELECT explode(array(0D, 1D)) AS label, 0.5D AS weight")
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=REG_PARAM,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = estimator.fit(materialize(_encode(union_all(patterns, prior), features)))
    rounded_params = {
        "intercept": round(model.intercept, DECIMALS),
        "weights": model.coefficients.toArray().round(DECIMALS).tolist(),
    }
    with VersionedFolder(spark, path).publish() as folder:
        write_report(spark, f"{folder}/{MODEL_FILE}", rounded_params)


def score(
    df: DataFrame, features: Mapping[str, str], path: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the probability predicted by the model published at `path`."""
    folder = VersionedFolder(df.sparkSession, path).current_folder()
    model = read_report(df.sparkSession, f"{folder}/{MODEL_FILE}", MODEL_SCHEMA)
    intercept, weights = model.selectExpr("intercept", "to_json(weights)").first()
    weights = F.from_json(F.lit(weights), MODEL_SCHEMA["weights"])
    encoded = _encode(df.selectExpr("*", *_feature_exprs(features)), features)
    vector = F.unwrap_udt("features")
    terms = F.zip_with(
        vector["indices"], vector["values"], lambda idx, value: weights[idx] * value
    )
    logit = F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term)
    return encoded.select(*df.columns, (1 / (1 + F.exp(-logit))).alias(output_col))
