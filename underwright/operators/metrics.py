"""Discrimination metrics for credit scores: AUC, ROC curve, confusion matrix and score bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from underwright.domain import TARGET
from underwright.functions.numbers import clip
from underwright.functions.sql import literal, aliased_columns, quoted, with_columns
from underwright.functions.statistics import gini
from underwright.operators.binning import DECILES, assign_bins, compute_quantile_cuts
from underwright.operators.ordering import (
    assign_range_buckets,
    rank_report,
    with_running_totals,
    window,
)
from underwright.operators.quantiles import OrderStatistics
from underwright.sources.tables import materialize


def count_by_score(
    scored_df: DataFrame,
    group_by: Sequence[str] = (),
    score: str = "score",
    label: str = TARGET,
) -> DataFrame:
    """Compute ``n_good`` and ``n_bad`` per group and distinct ``score``. Scores must not be missing."""
    return scored_df.groupBy(*group_by, *aliased_columns(score=quoted(score))).agg(
        *aliased_columns(
            n_good=f"count_if({quoted(label)} = 1)",
            n_bad=f"count_if({quoted(label)} = 0)",
        )
    )


def compute_auc_from_counts(
    counts_df: DataFrame,
    group_by: Sequence[str] = (),
    binned: bool = False,
    **extra_sums: str,
) -> DataFrame:
    """Compute the exact ``auc`` per group from the output of ``count_by_score``.

    The AUC is the probability that a good row scores higher than a bad one, with ties counting as half. It is null if
    either class is absent. The result also includes ``n_good``, ``n_bad``, ``min_score`` and ``max_score``.
    ``extra_sums`` maps additional output columns to expressions over the counts, which are summed in the same pass.

    Scores are split into range buckets, concordant pairs are counted within each bucket, and the bucket aggregates
    are then merged the same way, so no task processes an entire group. Set ``binned`` to skip the bucketing when
    there are only a few distinct scores.
    """

    def merge_score_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        cumulative_df = with_columns(
            df, bad_below=f"sum(n_bad) {window(keys, 'min_score')} - n_bad"
        )
        return cumulative_df.groupBy(*keys).agg(
            *aliased_columns(
                wins="sum(wins + double(n_good) * bad_below)",
                min_score="min(min_score)",
                max_score="max(max_score)",
                **{name: f"sum({name})" for name in ["n_good", "n_bad", *extra_sums]},
            )
        )

    initial_exprs = dict(
        wins="n_good * (n_bad / 2)", min_score="score", max_score="score", **extra_sums
    )
    if binned:
        ranges_df = with_columns(counts_df, **initial_exprs)
    else:
        ranges_df = merge_score_ranges(
            with_columns(assign_range_buckets(counts_df, "score"), **initial_exprs),
            [*group_by, "_slice"],
        )
    return with_columns(
        merge_score_ranges(ranges_df, group_by),
        auc="try_divide(wins, double(n_good) * n_bad)",
    ).drop("wins")


def compute_auc(
    scored_df: DataFrame,
    group_by: Sequence[str] = (),
    score: str = "score",
    label: str = TARGET,
) -> DataFrame:
    """Compute ``n_scored``, ``n_bad`` and the exact ``auc`` and ``gini`` per group of scored rows."""
    return compute_auc_from_counts(
        count_by_score(scored_df, group_by, score, label), group_by
    ).selectExpr(
        *group_by,
        "n_good + n_bad AS n_scored",
        "n_bad",
        "auc",
        f"{gini('auc')} AS gini",
    )


def estimate_auc(
    scored_df: DataFrame,
    group_by: Sequence[str],
    num_quantiles: int = 2000,
    label: str = TARGET,
) -> DataFrame:
    """Approximate ``compute_auc`` in one pass without a sort, to within 1.2/``num_quantiles`` of the exact AUC.

    Each class is summarized by ``num_quantiles`` score quantiles. Quantiles are rank-based, so clustered or tied
    scores do not increase the error.
    """
    probabilities = literal([(i + 0.5) / num_quantiles for i in range(num_quantiles)])
    sketches_df = scored_df.groupBy(*group_by, label).agg(
        *aliased_columns(
            n="count(*)",
            quantiles=f"percentile_approx(score, {probabilities}, {10 * num_quantiles})",
        )
    )
    counts_df = (
        sketches_df.selectExpr("*", "posexplode(quantiles) AS (position, score)")
        .groupBy(*group_by, "score")
        .agg(
            *aliased_columns(
                n_good=f"count_if({quoted(label)} = 1)",
                n_bad=f"count_if({quoted(label)} = 0)",
                all_rows="sum(IF(position = 0, n, 0))",
                bad_rows=f"sum(IF(position = 0 AND {quoted(label)} = 0, n, 0))",
            )
        )
    )
    return compute_auc_from_counts(
        counts_df, group_by, binned=True, all_rows="all_rows", bad_rows="bad_rows"
    ).selectExpr(
        *group_by,
        "all_rows AS n_scored",
        "bad_rows AS n_bad",
        "auc",
        f"{gini('auc')} AS gini",
    )


def compare_to_benchmark(
    metrics_df: DataFrame, model_column: str, benchmark: str
) -> DataFrame:
    """Add ``improvement_pct`` over the benchmark's ``gini``, and ``gini_rank``, to a table with one row per model."""
    benchmark_gini = (
        f"max(IF({quoted(model_column)} = {literal(benchmark)}, gini, NULL)) OVER ()"
    )
    comparison_df = with_columns(
        metrics_df,
        improvement_pct=f"try_divide(100 * (gini - {benchmark_gini}), {benchmark_gini})",
    )
    return rank_report(comparison_df, "gini_rank", f"gini DESC, {quoted(model_column)}")


def compute_roc_curve(
    scored_df: DataFrame, group_by: Sequence[str] = (), label: str = TARGET
) -> DataFrame:
    """Return the origin and one ROC point per distinct score, highest first. Good payers are the positive class."""
    bucketed_df = assign_range_buckets(
        count_by_score(scored_df, group_by, label=label), "-score"
    )
    points_df = with_running_totals(
        bucketed_df, group_by, "-score", points="1", good="n_good", bad="n_bad"
    )
    # Duplicate the first point and scale one copy by zero to produce the origin.
    return points_df.selectExpr(
        "*", "explode(IF(cum_points = 1, array(0, 1), array(1))) AS scale"
    ).selectExpr(
        *group_by,
        "scale * cum_points AS point_no",
        "IF(scale = 1, score, NULL) AS threshold",
        "scale * cum_good AS tp",
        "scale * cum_bad AS fp",
        "try_divide(scale * cum_good, all_good) AS tpr",
        "try_divide(scale * cum_bad, all_bad) AS fpr",
    )


def compute_confusion_matrix(
    scored_df: DataFrame,
    thresholds: Sequence[float],
    group_by: Sequence[str] = (),
    label: str = TARGET,
) -> DataFrame:
    """Compute the confusion matrix and its rates per group and threshold. Scores >= the threshold are accepted."""
    is_good = f"{quoted(label)} = 1"
    matrix_df = (
        with_columns(
            scored_df,
            threshold=f"explode({literal(sorted(set(map(float, thresholds))))})",
        )
        .groupBy(*group_by, "threshold")
        .agg(
            *aliased_columns(
                tp=f"count_if(score >= threshold AND {is_good})",
                fp=f"count_if(score >= threshold AND NOT {is_good})",
                tn=f"count_if(score < threshold AND NOT {is_good})",
                fn=f"count_if(score < threshold AND {is_good})",
            )
        )
    )
    return matrix_df.selectExpr(
        "*",
        "try_divide(tp, tp + fn) AS sensitivity",
        "try_divide(tn, tn + fp) AS specificity",
        "coalesce(try_divide(tp, tp + fp), 0) AS precision_good",
        "(sensitivity + specificity) / 2 AS auc_at_threshold",
        f"{gini('auc_at_threshold')} AS gini_at_threshold",
    )


def compute_score_band_risk(
    scored_df: DataFrame, model_column: str, bands: int = DECILES, label: str = TARGET
) -> DataFrame:
    """Compute observed and predicted risk per quantile band of each model's scores, which are clipped to [0, 1]."""
    counts_df = count_by_score(
        with_columns(scored_df, score=clip("score", 0.0, 1.0)),
        [model_column],
        label=label,
    )
    values_df = materialize(
        counts_df.select(
            "n_bad",
            *aliased_columns(
                variable=quoted(model_column), value="score", n="n_good + n_bad"
            ),
        )
    )
    statistics = OrderStatistics(values_df, weight="n")
    band_risk_df = (
        assign_bins(
            values_df,
            compute_quantile_cuts(
                statistics, dict.fromkeys(statistics.variables, bands)
            ),
        )
        .groupBy(*aliased_columns(**{model_column: "variable"}, band_no="bin + 1"))
        .agg(
            *aliased_columns(
                min_score="min(value)",
                max_score="max(value)",
                n_scored="sum(n)",
                n_bad="sum(n_bad)",
                risk_rate="sum(n_bad) / sum(n)",
                predicted_risk="sum((1 - value) * n) / sum(n)",
            )
        )
    )
    share_expr = f"try_divide(sum(n_bad) {window([model_column], 'band_no')}, sum(n_bad) {window([model_column])})"
    return with_columns(band_risk_df, cum_bad_share=share_expr)
