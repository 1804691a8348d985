"""Score stability diagnostics: outlier influence, score change attribution and population drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    log,
    lower,
    min_by,
    posexplode,
    when,
)

from ledger_risk.functions.scores import BAND_COUNT, score_band
from ledger_risk.operators.latest import top_n_per_key
from ledger_risk.scoring.scale import Population

# Below this scaled value, a feature barely discriminates between wallets.
_COMPRESSED_THRESHOLD = 0.01

# Additive smoothing for band counts, to avoid log(0) when a band is empty.
_SMOOTHING = 0.5


def find_feature_max_wallets(population: Population) -> DataFrame:
    """Find the wallet with each feature's maximum and measure its effect on the scaled values.

    `runner_up_value` is the maximum excluding that wallet. `squeezed_share` is the fraction of
    wallets in the bottom 1% of the feature's range.
    """
    feature_cols = list(population.scale.weights)
    feature_values = population.features.unpivot(
        "wallet", feature_cols, "feature", "value"
    )
    top_two = top_n_per_key(feature_values, ["feature"], [desc("value"), "wallet"], 2)
    max_wallets = top_two.groupBy("feature").agg(
        min_by("wallet", "place").alias("wallet"),
        F.max("value").alias("max_value"),
        expr("max(value) FILTER (WHERE place = 2) AS runner_up_value"),
    )
    scaled_values = population.normalized.unpivot([], feature_cols, "feature", "value")
    compressed_share = avg((col("value") < _COMPRESSED_THRESHOLD).cast("int")).alias(
        "squeezed_share"
    )
    return max_wallets.join(
        scaled_values.groupBy("feature").agg(compressed_share), "feature"
    )


def attribute_score_changes(previous: Population, current: Population) -> DataFrame:
    """Decompose each wallet's score change into population shift and the wallet's own activity.

    `population_points` is the change from rescoring the wallet's previous features on the current
    scale, and `own_points` is the remainder. New wallets are excluded.
    """
    baseline_scores = previous.features.select(
        "wallet",
        previous.scale.credit_score.alias("previous_score"),
        current.scale.credit_score.alias("idle_score"),
    )
    return baseline_scores.join(current.scores, "wallet").selectExpr(
        "wallet",
        "previous_score",
        "credit_score",
        "idle_score - previous_score AS population_points",
        "credit_score - idle_score AS own_points",
    )


def score_drift(history: DataFrame) -> DataFrame:
    """Compute the monthly population stability index (PSI) over the ten score bands.

    `history` is the output of `compute_score_history`. The PSI compares each month with the
    previous calendar month, and is null if that month is missing. Lenders commonly treat a PSI
    above 0.25 as a sign that existing score cut-offs are no longer valid.
    """
    band = score_band(col("credit_score"))
    monthly_stats = history.groupBy("month_start").agg(
        count("*").alias("wallets"),
        avg("credit_score").alias("mean_score"),
        array(*(count_if(band == n + 1) for n in range(BAND_COUNT))).alias(
            "band_sizes"
        ),
    )
    share = (col("size") + _SMOOTHING) / (col("wallets") + _SMOOTHING * BAND_COUNT)
    band_window = Window.partitionBy("band").orderBy("month_start")
    is_consecutive = lag("month_start").over(band_window) == add_months(
        "month_start", -1
    )
    previous_share = when(is_consecutive, lag(share).over(band_window))
    return (
        monthly_stats.select("*", posexplode("band_sizes").alias("band", "size"))
        .withColumn("shift", (share - previous_share) * log(share / previous_share))
        .groupBy("month_start", "wallets", "mean_score")
        .agg(F.sum("shift").alias("stability_index"))
    )


def split_wallets(scored_df: DataFrame) -> DataFrame:
    """Find addresses with multiple case variants in the ledger, each of which is scored separately."""
    addresses = scored_df.groupBy(lower("wallet").alias("address")).agg(
        count("*").alias("spellings"),
        F.sum("num_actions").alias("events"),
        F.min("credit_score").alias("lowest_score"),
        F.max("credit_score").alias("highest_score"),
    )
    return addresses.filter("spellings > 1")
