"""Models trained on the risk map and on historical losses.

Each model holds out a fifth of its labelled data, then logs and stores its metrics on that holdout set.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from zonetag.functions.planar import BOX, double
from zonetag.operators.columns import to_named_columns
from zonetag.operators.containment import AreaIndex
from zonetag.operators.copies import count_duplicate_shapes
from zonetag.operators.smoothing import KernelSmoother
from zonetag.plans.book import Book
from zonetag.session import materialize, new_work_path
from zonetag.sources.folders import entries, overwrite_table

log = logging.getLogger(__name__)

HOLDOUT_ONE_IN = 5

_SMOOTHING_SIDES = [500.0 * 2**step for step in range(7)]

_IS_VALID_YEAR = "year_built BETWEEN 1000 AND 2999"
_LOSS_FEATURES = {
    "tag": "lower(trim(risk_label))",
    "use": "coalesce(lower(trim(occupancy)), '')",
    "material": "coalesce(lower(trim(construction)), '')",
    "age": f"IF({_IS_VALID_YEAR}, (1980 - year_built) / 50D, 0D)",
    "is_undated": f"IF({_IS_VALID_YEAR}, 0D, 1D)",
}


def predict_unmapped_severity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate severity for locations outside all training boundaries by smoothing over nearby boundaries."""
    portfolio = Book(spark, data_dir)
    rated = (
        portfolio.rated_boundaries()
        .where("severity IS NOT NULL")
        .selectExpr(
            "boundary_id",
            "severity",
            f"boundary_id % {HOLDOUT_ONE_IN} = 0 AS is_withheld",
            "wkt",
        )
    )
    shapes = count_duplicate_shapes(
        rated.distinct(), "boundary_id", "severity", "is_withheld"
    )
    index = AreaIndex.build(shapes, unique=True)
    train_df = index.areas.where("NOT is_withheld")
    samples = train_df.select(
        *to_named_columns(**BOX.centre._asdict(), value="severity")
    )
    unrated = index.tag(portfolio.points(), "NOT is_withheld").where("shape_id IS NULL")
    smoother = KernelSmoother.fit(samples, _SMOOTHING_SIDES)
    predictions = materialize(smoother.estimate(unrated.select("poi_id", "x", "y")))

    baseline_sql = "NULL" if smoother.mean is None else double(smoother.mean)
    metrics = (
        index.matches(predictions, "is_withheld", unique=True)
        .groupBy("shape_id", "severity", "copies")
        .agg(*to_named_columns(error="avg(abs(estimate - severity))"))
        .agg(
            *to_named_columns(
                withheld_areas="coalesce(sum(copies), 0)",
                mean_error="sum(copies * error) / sum(copies)",
                error_of_constant=f"sum(copies * abs(double({baseline_sql}) - severity)) / sum(copies)",
            )
        )
    )
    _report_metrics(metrics, output or new_work_path(spark, "severity-model"))
    return predictions.selectExpr("poi_id", "estimate AS estimated_severity")


def loss_probability_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a logistic regression for fire losses on tags and building features, and score every location.

    The model is saved as ``model`` in the output folder, overwriting any previous model.
    """
    portfolio = Book(spark, data_dir)
    output = output or new_work_path(spark, "loss-model")
    split_sql = f"""CASE WHEN had_loss IS NULL THEN 'unlabelled'
        WHEN poi_id % {HOLDOUT_ONE_IN} = 0 THEN 'test' ELSE 'train' END"""
    locations = materialize(
        portfolio.tagged_points("occupancy", "construction", "year_built")
        .join(portfolio.read("poi_losses"), "poi_id", "left")
        .selectExpr("* EXCEPT (x, y, boundary_id)", f"{split_sql} AS data_role")
    )
    train_loss_model(locations.where("data_role = 'train'"), f"{output}/model")
    predictions = materialize(score_losses(locations, f"{output}/model"))

    test_df = predictions.where("data_role = 'test'").selectExpr(
        "*", "double(had_loss) AS label"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="loss_probability")
    metrics = test_df.agg(
        *to_named_columns(
            test_rows="count(*)",
            area_under_roc=double(evaluator.evaluate(test_df)),
            mean_probability="avg(loss_probability)",
            loss_share="avg(label)",
        )
    )
    _report_metrics(metrics, output)
    return predictions.select("poi_id", "risk_label", "data_role", "loss_probability")


def train_loss_model(train_df: DataFrame, folder: str) -> None:
    """Fit and save a ``had_loss`` model. Rows with identical features and label form one weighted sample."""
    if unexpected_entries := set(entries(train_df.sparkSession, folder)) - {
        "metadata",
        "stages",
    }:
        raise ValueError(
            f"{folder} holds {min(unexpected_entries)}, which is no earlier model; not replacing it"
        )
    # One half-weight sample per class, with null features, keeps the fit defined on single-class input.
    prior = train_df.sparkSession.sql(
        "VALUES (0D, 0.5D), (1D, 0.5D) AS prior(label, weight)"
    )
    samples = (
        train_df.select(
            *to_named_columns(**_LOSS_FEATURES, label="double(had_loss)", weight="1D")
        )
        .unionByName(prior, allowMissingColumns=True)
        .groupBy(*_LOSS_FEATURES, "label")
        .agg(*to_named_columns(weight="sum(weight)"))
    )
    hasher = FeatureHasher(
        inputCols=list(_LOSS_FEATURES), outputCol="features", numFeatures=4096
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
    )
    Pipeline(stages=[hasher, regression]).fit(
        materialize(samples)
    ).write().overwrite().save(folder)


def score_losses(tagged: DataFrame, folder: str) -> DataFrame:
    """Add ``loss_probability`` to rows with a risk label, occupancy, construction and year built."""
    predictions = PipelineModel.load(folder).transform(
        tagged.select("*", *to_named_columns(**_LOSS_FEATURES))
    )
    return predictions.select(
        *tagged.columns, vector_to_array("probability")[1].alias("loss_probability")
    )


def _report_metrics(metrics: DataFrame, folder: str) -> None:
    saved_metrics = overwrite_table(metrics, f"{folder}/quality")
    log.info("Quality on held-out data: %s", saved_metrics.first().asDict())
