"""Tests for approximate aggregates and ML models, using brute-force references and held-out data."""

import json

import numpy as np
import pytest

from tallyward.operators.claims import segmentation
from tallyward.operators.claims.providers import PROVIDER_KEY
from tallyward.plans import claim_review
from tallyward.queries import claims, definitions, gold, providers, review
from tests import samples
from tests.comparing import run_sql, values


def run_reference_sql(name: str, data_dir: str):
    return run_sql(definitions.build_standalone_sql(name), data_dir).to_pandas()


def within_cluster_sum_of_squares(points: np.ndarray, clusters: np.ndarray) -> float:
    return sum(
        ((points[clusters == c] - points[clusters == c].mean(axis=0)) ** 2).sum()
        for c in set(clusters)
    )


def fit_reference_kmeans(points: np.ndarray, seed: int) -> np.ndarray:
    """Run k-means++ with four clusters and return the cluster assignments."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    for _ in range(3):
        min_sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(100):
        clusters = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[clusters == c].mean(axis=0) for c in set(clusters)]
        )
    return clusters


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def make_provider_metrics(spark, rows):
    schema = ", ".join(
        [
            *(f"{key} STRING" for key in PROVIDER_KEY),
            *(f"{f} DOUBLE" for f in segmentation.FEATURES),
        ]
    )
    return spark.createDataFrame(
        [(f"P{i}", "Elm", "North", *row) for i, row in enumerate(rows)], schema
    )


def test_segments_are_close_to_reference_wcss_and_labelled_by_cluster_means(
    spark, sample_dir
):
    metrics = run_reference_sql("provider_kpis", sample_dir).merge(
        run_reference_sql("provider_efficiency", sample_dir)
    )
    segments = metrics.merge(providers.provider_segments(spark, sample_dir).toPandas())
    points = segments[list(segmentation.FEATURES)].fillna(0).to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    best_wcss = min(
        within_cluster_sum_of_squares(points, fit_reference_kmeans(points, seed))
        for seed in range(10)
    )
    assert len(segments) == len(metrics)
    assert set(segments.provider_cluster) == {0, 1, 2, 3}
    assert (
        within_cluster_sum_of_squares(points, segments.provider_cluster.to_numpy())
        <= 1.15 * best_wcss
    )
    assert (
        segments.groupby("provider_segment").total_paid.mean().idxmax()
        == "High-cost provider segment"
    )


def test_segments_do_not_depend_on_partitioning(spark):
    metrics_df = make_provider_metrics(
        spark, np.random.default_rng(0).random((40, 7)).tolist()
    )
    runs = [
        segmentation.with_segments(df, 3, seed=7, restarts=2)
        for df in (metrics_df, metrics_df.repartition(3))
    ]
    assert values(runs[0], "provider_id", "provider_cluster") == values(
        runs[1], "provider_id", "provider_cluster"
    )


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    metrics_df = make_provider_metrics(
        spark, [[float(i), *[None] * 6] for i in range(distinct)] * 2
    )
    clusters = values(
        segmentation.with_segments(metrics_df, restarts=2),
        "provider_id",
        "provider_cluster",
    )
    assert sorted(clusters.values()) == sorted([*range(distinct)] * 2)


def test_review_model_meets_markup_baseline_on_test_split_and_scores_new_claims(
    spark, sample_dir, tmp_path
):
    benchmarked = run_reference_sql("claims_benchmarked", sample_dir)
    scored = (
        review.claim_review_model(spark, sample_dir, str(tmp_path))
        .toPandas()
        .merge(benchmarked)
    )
    test_split = scored[scored.data_split == "test"]
    test_auc = area_under_roc(
        test_split.review_score.to_numpy(), test_split.label.to_numpy()
    )
    markup = (
        test_split.billed_amount / (test_split.medicare_benchmark_amount + 1)
    ).to_numpy()
    assert len(scored) == len(benchmarked)
    assert scored.review_score.between(0, 1).all()
    assert len(test_split) == scored.label.count() // 4
    assert test_auc >= area_under_roc(markup, test_split.label.to_numpy())

    model_card = json.loads(next((tmp_path / "model_card").glob("part-*")).read_text())
    assert {row["data_split"]: row["area_under_roc"] for row in model_card["quality"]}[
        "test"
    ] == pytest.approx(test_auc)
    high_markup_claim = {"claim_id": "steep", "billed_amount": "900", "payer": None}
    new_claims_df = samples.claims(spark, {"claim_id": "plain"}, high_markup_claim)
    scores = values(
        claim_review.score_new_claims(new_claims_df, str(tmp_path)),
        "claim_id",
        "review_score",
    )
    assert scores["steep"] > scores["plain"]


def test_latest_review_outcome_sets_label_and_single_class_training_returns_base_rate(
    spark, tmp_path
):
    outcomes = [
        ("C0", "confirmed"),
        ("C0", "cleared"),
        ("C1", "cleared"),
        ("C2", "cleared"),
        ("C3", "confirmed"),
    ]
    outcomes += [
        ("C3", "pending"),
        ("C4", "Confirmed"),
        ("unknown", "confirmed"),
        (None, "cleared"),
    ]
    rows = [
        {
            "review_id": review_id,
            "claim_id": claim_id,
            "outcome": outcome,
            "reviewed_at": samples.timestamp_at(0),
        }
        for review_id, (claim_id, outcome) in enumerate(outcomes)
    ]
    reviews_df = samples.table(spark, "claim_reviews", rows)
    scored_df = claim_review.train_and_score(
        samples.claims(spark, *[{}] * 5), reviews_df, str(tmp_path)
    )
    assert values(scored_df, "claim_id", "label", "data_split", "review_score") == {
        **dict.fromkeys(["C0", "C1", "C2"], (0, "train", 0.2)),
        "C3": (1, "test", 0.2),
        "C4": (None, "unlabelled", 0.2),
    }


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_member_counts_are_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    clean_rows = (
        claims.claims_clean(spark, data_dir)
        .select("service_month", "payer", "member_id")
        .collect()
    )
    members = {}
    for month, payer, member in clean_rows:
        for key in [
            ("month_payer", month, payer),
            ("month", month, None),
            ("payer", None, payer),
            ("all", None, None),
        ]:
            members.setdefault(key, []).append(member)
    estimates = {
        tuple(row[:3]): row[3:]
        for row in claims.approx_member_counts(spark, data_dir).collect()
    }
    assert estimates == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in members.items()
    }


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts = {}
    for row in run_sql(
        definitions.build_standalone_sql("silver_claim_line_financial"), data_dir
    ).to_pylist():
        if row["amount"] is not None:
            amounts.setdefault(
                (row["claim_type_code"], row["analytical_category"]), []
            ).append(row["amount"])
    estimates = gold.approx_cost_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts)
    for row in estimates:
        ordered = sorted(amounts[row.claim_type_code, row.analytical_category])
        assert (row.value_count, row.min_amount, row.max_amount) == (
            len(ordered),
            ordered[0],
            ordered[-1],
        )
        for quantile, estimate in [
            (0.5, row.p50_amount),
            (0.9, row.p90_amount),
            (0.95, row.p95_amount),
        ]:
            ranks = [
                rank for rank, amount in enumerate(ordered, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * len(ordered)) for rank in ranks)
                <= 0.001 * len(ordered) + 1
            )
