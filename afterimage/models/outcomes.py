"""Prediction of an incident's later outcomes from its first published version.

Examples are split by the timestamp of their first version to mirror production use: the model is
trained on older incidents with known outcomes and scores newer ones.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.functions.flags import is_true
from afterimage.functions.times import timestamp_ntz_lit
from afterimage.incidents import get_first_versions, normalize_offence_class
from afterimage.storage import materialized

HORIZON = timedelta(days=90)

# First-version columns from which the features are derived.
INPUT_COLUMNS = (
    "updated_on",
    "date",
    "primary_type",
    "location_description",
    "domestic",
    "arrest",
)

# All features are categorical. They are defined in SQL so that they are saved with the model.
_FEATURES = {
    "_class": "upper(trim(primary_type))",
    "_place": "location_description",
    "_domestic": "string(domestic)",
    "_arrest": "string(arrest)",
    "_delay": "string(floor(log2(1 + datediff(to_date(updated_on), to_date(date)))))",
}
_NUM_HASH_FEATURES = 2**14


def arrest_examples(history: DataFrame, horizon: timedelta = HORIZON) -> DataFrame:
    """Return first versions without an arrest; `outcome` is true if one was recorded within the horizon."""
    first_versions = get_first_versions(history).filter(~is_true("arrest"))
    return _with_outcome(
        first_versions, history, horizon, lambda later: later["arrest"]
    )


def reclassification_examples(
    history: DataFrame, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return all first versions; `outcome` is true if the offence class changed within the horizon."""

    def is_reclassified(later: Column) -> Column:
        return ~normalize_offence_class(later["primary_type"]).eqNullSafe(
            normalize_offence_class()
        )

    return _with_outcome(get_first_versions(history), history, horizon, is_reclassified)


def filter_published_before(first_versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the training split. Leave at least one horizon between `cutoff` and the end of the history."""
    return first_versions.filter(F.col("updated_on") < timestamp_ntz_lit(cutoff))


def filter_published_since(first_versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the scoring split: first versions published at or after `cutoff`."""
    return first_versions.filter(F.col("updated_on") >= timestamp_ntz_lit(cutoff))


def train(examples: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression on `outcome` and save it to a new `path` as a pipeline that accepts raw records.

    Identical examples are aggregated into weighted rows, so the optimizer iterates over feature
    combinations rather than incidents. A standard normal prior on each coefficient regularizes
    rare categories; null and unseen categories contribute nothing.
    """
    feature_transformer = SQLTransformer(
        statement=f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in _FEATURES.items())} FROM __THIS__"
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    example_counts = (
        feature_transformer.transform(examples)
        .groupBy(*_FEATURES, F.col("outcome").cast("double").alias("label"))
        .count()
    )
    # A pseudocount of 0.5 per label keeps the fit well defined when the data has only one class or is empty.
    prior = (
        examples.sparkSession.range(2, numPartitions=1)
        .toDF("label")
        .withColumn("count", F.lit(0.5))
    )
    # Sort so that the floating-point sums, and therefore the model, are deterministic.
    sorted_counts = example_counts.unionByName(prior, allowMissingColumns=True).orderBy(
        *example_counts.columns
    )
    with materialized(sorted_counts) as training_data:
        total_weight = training_data.agg(F.sum("count")).first()[0]
        regression = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=1 / total_weight,
            standardization=False,
            tol=1e-4,
        )
        model = PipelineModel(
            [
                feature_transformer,
                hasher,
                regression.fit(hasher.transform(training_data)),
            ]
        )
    model.save(path)
    # Reload to drop the training summary, which would be serialized into every task along with the SparkSession.
    return PipelineModel.load(path)


def score(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Add the predicted `probability` of the outcome. Load a saved model with `PipelineModel.load`."""
    return model.transform(records).select(
        *records.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_outcome(
    first_versions: DataFrame,
    history: DataFrame,
    horizon: timedelta,
    outcome_predicate: Callable[[Column], Column],
) -> DataFrame:
    later = F.col("later")
    # Only the first occurrence of each state matters, which reduces even a constantly republished id to a few rows.
    states = history.groupBy("id", "arrest", "primary_type").agg(
        F.min("updated_on").alias("updated_on")
    )
    versions = states.select(
        "id", F.struct("updated_on", "arrest", "primary_type").alias("later")
    )
    within_horizon = later["updated_on"] <= F.col("updated_on") + F.lit(horizon)
    return (
        versions.join(first_versions.select("id", *INPUT_COLUMNS), "id")
        .groupBy("id", *INPUT_COLUMNS)
        .agg(
            F.bool_or(is_true(within_horizon & outcome_predicate(later))).alias(
                "outcome"
            )
        )
    )
