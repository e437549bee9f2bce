"""Train, save and apply the claim review model."""

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from tallyward.operators.claims import review_model
from tallyward.operators.claims.review_model import ModelSettings
from tallyward.operators.metrics import nest_records
from tallyward.plans.inputs import load_benchmarked_claims
from tallyward.sources.scratch import materialize, staging
from tallyward.sources.sinks import TableWriter


def train_and_score(
    claims: DataFrame,
    reviews: DataFrame,
    output: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train and save the ``model`` with its ``model_card``, and return each claim's label, split and score."""
    labelled = materialize(review_model.label_claims(claims, reviews))
    review_model.train(
        labelled.filter("data_split = 'train'"), settings
    ).write().overwrite().save(f"{output}/model")
    model = PipelineModel.load(f"{output}/model")
    eval_metrics = nest_records(
        review_model.evaluate(review_model.with_review_score(labelled, model)),
        "quality",
    )
    parameters = struct(
        *(lit(value).alias(name) for name, value in asdict(settings).items())
    )
    TableWriter(output).json(
        "model_card", eval_metrics.withColumn("parameters", parameters)
    )
    scores = review_model.with_review_score(claims, model).select(
        "claim_id", "review_score"
    )
    return scores.join(
        labelled.select("claim_id", "label", "data_split"), "claim_id", "left"
    ).selectExpr(
        "claim_id",
        "label",
        "coalesce(data_split, 'unlabelled') AS data_split",
        "review_score",
    )


def score_new_claims(claims: DataFrame, output: str) -> DataFrame:
    """Add ``review_score`` to benchmarked claims using the model saved under ``output``."""
    return review_model.with_review_score(claims, PipelineModel.load(f"{output}/model"))


def run(
    spark: SparkSession,
    claims: str,
    reviews: str,
    output: str,
    fee_schedule: str | None = None,
    provider_services: str | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Train the review model on auditor-labelled claims and score every claim.

    Writes the ``model``, ``model_card`` and ``scores``, and returns the scores.
    """
    with staging(spark) as stage:
        benchmarked = stage(
            load_benchmarked_claims(
                spark, claims, fee_schedule, provider_services, multiline=multiline
            )
        )
        return TableWriter(output).table(
            "scores", train_and_score(benchmarked, spark.read.parquet(reviews), output)
        )
