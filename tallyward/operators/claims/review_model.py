"""A binary classifier, trained on audit outcomes, that predicts which claims have billing problems."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tallyward.functions.expressions import double_literal, named_columns
from tallyward.operators.ranking import RankSpec, with_running_totals, with_rank_stats
from tallyward.operators.relational import first_per_key

# Cleaning replaces unparseable amounts with 0, making the markup meaningless, hence the two missing-value flags.
_NUMERIC_FEATURES = {
    "markup": "least(greatest(coalesce(ln(try_divide(billed_amount, medicare_benchmark_amount)), 0), -2), 3)",
    "lacks_charge": "billed_amount = 0",
    "lacks_benchmark": "medicare_benchmark_amount = 0",
    "charge_size": "log1p(billed_amount)",
    "round_charge": "billed_amount > 0 AND billed_amount % 100 = 0",
    "allowed_share": "coalesce(try_divide(allowed_amount, billed_amount), 0)",
    "denied": "denial_flag",
}
_CATEGORICAL_FEATURES = ("payer", "service_category")


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the logistic regression pipeline."""

    regularisation: float = 0.01
    max_iterations: int = 50
    tolerance: float = 1e-4
    category_buckets: int = 256


def label_claims(claims: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return claims that have a completed review, adding ``label`` and ``data_split``.

    The label comes from the claim's latest confirmed or cleared review. The most recently reviewed 25% of
    claims form the test set, since the model will be used to score future claims.
    """
    completed_reviews_df = reviews.filter("outcome IN ('confirmed', 'cleared')").dropna(
        subset="claim_id"
    )
    latest_reviews_df = first_per_key(
        completed_reviews_df, ["claim_id"], ["reviewed_at DESC", "review_id DESC"]
    )
    reviewed_claims_df = claims.join(
        latest_reviews_df.select("claim_id", "reviewed_at", "review_id", "outcome"),
        "claim_id",
    )
    split_expr = (
        "if(verdicts_so_far > verdicts_in_all - verdicts_in_all DIV 4, 'test', 'train')"
    )
    numbered_df = with_running_totals(
        reviewed_claims_df, ["reviewed_at", "review_id"], verdicts="1"
    )
    return numbered_df.select(
        *claims.columns,
        *named_columns(label="int(outcome = 'confirmed')", data_split=split_expr),
    )


def train(
    labeled_claims: DataFrame, settings: ModelSettings = ModelSettings()
) -> PipelineModel:
    """Fit the model on labeled claims. If either class is missing, it always predicts the smoothed base rate.

    The pipeline includes feature engineering, so a saved model can score benchmarked claims directly.
    """
    counts = labeled_claims.agg(
        *named_columns(claims="count(*)", confirmed="count_if(label = 1)")
    ).first()
    if counts.confirmed in (0, counts.claims):
        base_rate = double_literal((counts.confirmed + 1) / (counts.claims + 2))
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {base_rate} AS review_score FROM __THIS__"
                )
            ]
        )
    features_sql = ", ".join(
        f"double({sql}) AS {name}" for name, sql in _NUMERIC_FEATURES.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCol="categories",
            numFeatures=settings.category_buckets,
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
        ),
        LogisticRegression(
            regParam=settings.regularisation,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
        ),
    ]
    return Pipeline(stages=stages).fit(labeled_claims)


def with_review_score(claims: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``review_score``, the predicted probability that an auditor would confirm a billing problem."""
    predictions_df = model.transform(claims)
    if "probability" in predictions_df.columns:
        predictions_df = predictions_df.withColumn(
            "review_score", vector_to_array("probability")[1]
        )
    return predictions_df.select(*claims.columns, "review_score")


def evaluate(scored_claims: DataFrame) -> DataFrame:
    """Compute the claim count, confirmed share, exact ROC AUC and Brier score for each ``data_split``."""
    positive_count = "double(count_if(label = 1))"
    negative_count = "count_if(label = 0)"
    rank_sum = "sum(label * (score.below + 1 + score.through) / 2)"
    metrics = named_columns(
        claim_count="count(*)",
        confirmed_share="avg(label)",
        area_under_roc=f"try_divide({rank_sum} - {positive_count} * ({positive_count} + 1) / 2, {positive_count} * {negative_count})",
        brier_score="avg(pow(review_score - label, 2))",
    )
    predictions_df = scored_claims.select("data_split", "label", "review_score")
    ranked_df = with_rank_stats(
        predictions_df, score=RankSpec("review_score", within="data_split")
    )
    return ranked_df.groupBy("data_split").agg(*metrics)
