"""Convert per-feature contributions into human-readable risk drivers for analysts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.domain import SEED
from riskloom.functions.literals import typed_literal
from riskloom.operators.ordering import add_row_numbers, add_running_totals
from riskloom.operators.sizing import broadcast_if_small

DRIVERS_PER_USER = 5
NO_DRIVER_TEXT = "no notable driver"

# Phrase lists up to this length are inlined as literals; longer ones are joined.
MAX_INLINE_PHRASES = 256

DRIVER_COLUMNS = (
    "driver_rank",
    "feature",
    "driver_label",
    "contribution",
    "abs_contribution",
)
PREDICTION_DETAIL_COLUMNS = (
    "predicted_risk_label",
    "risk_score_high",
    "anomaly_score",
    "anomaly_flag",
)


def add_driver_labels(df: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add the `driver_label` for each `feature`.

    An exact key match takes precedence, followed by the first phrase in list order whose key plus an underscore is
    a prefix of the feature. The fallback is the feature name with underscores replaced by spaces.
    """
    fallback = F.expr("replace(feature, '_', ' ')")
    phrase_rows = (
        phrases.select("list_order", "feature_key", "driver_label")
        .limit(MAX_INLINE_PHRASES + 1)
        .collect()
    )
    if len(phrase_rows) > MAX_INLINE_PHRASES:
        matched = broadcast_if_small(
            _match_phrases_by_prefix(df.select("feature").distinct(), phrases)
        )
        return df.join(matched, "feature", "left").withColumn(
            "driver_label", F.coalesce("driver_label", fallback)
        )

    phrase_rows.sort()
    labels_by_key = typed_literal(
        {key: label for _, key, label in phrase_rows}, "map<string,string>"
    )
    prefix_labels = typed_literal(
        [[f"{key}_", label] for _, key, label in phrase_rows], "array<array<string>>"
    )
    prefix_match = F.get(
        F.filter(prefix_labels, lambda entry: F.col("feature").startswith(entry[0])), 0
    )[1]
    return df.withColumn(
        "driver_label",
        F.coalesce(labels_by_key[F.col("feature")], prefix_match, fallback),
    )


def select_top_contributions(attributions: DataFrame) -> DataFrame:
    """Return each user's top five contributions towards high risk, or the top five by magnitude if none is positive."""
    window = Window.partitionBy("user_id").orderBy(
        F.expr("contribution <= 0"), F.desc("abs_contribution"), "feature"
    )
    # Filtering on the rank lets Spark keep only five rows per user before the shuffle.
    return (
        attributions.filter("contribution IS NOT NULL")
        .selectExpr("*", "abs(contribution) AS abs_contribution")
        .withColumn("driver_rank", F.row_number().over(window))
        .filter(f"driver_rank <= {DRIVERS_PER_USER}")
        .selectExpr("*", "max(contribution) OVER (PARTITION BY user_id) AS largest")
        .filter("contribution > 0 OR largest <= 0")
        .drop("largest")
    )


def get_labelled_drivers(attributions: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each user's top contributions with their driver labels."""
    return add_driver_labels(select_top_contributions(attributions), phrases)


def add_prediction_details(drivers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join prediction details to build the top-driver table. The details are null for users without a prediction."""
    details = predictions.select("user_id", *PREDICTION_DETAIL_COLUMNS)
    return drivers.join(details, "user_id", "left").select(
        "user_id", *PREDICTION_DETAIL_COLUMNS, *DRIVER_COLUMNS
    )


def summarise_drivers_per_user(drivers: DataFrame) -> DataFrame:
    """Return each user's `main_driver` and `main_drivers`, the distinct labels of the top five ranks in order."""
    ranked_labels = (
        "sort_array(collect_list(struct(driver_rank, driver_label))).driver_label"
    )
    return (
        drivers.filter(f"driver_rank <= {DRIVERS_PER_USER}")
        .groupBy("user_id")
        .agg(F.expr(f"{ranked_labels} AS labels"))
        .selectExpr(
            "user_id",
            "labels[0] AS main_driver",
            "array_join(array_distinct(labels), ' | ') AS main_drivers",
        )
    )


def add_driver_summary(users: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add the `summarise_drivers_per_user` columns, with placeholder text for users without drivers."""
    summary = summarise_drivers_per_user(drivers)
    return users.join(summary, "user_id", "left").fillna(
        NO_DRIVER_TEXT, ["main_driver", "main_drivers"]
    )


def compute_feature_importance(
    attributions: DataFrame, phrases: DataFrame, num_users: int | None = None
) -> DataFrame:
    """Rank features by mean absolute contribution over `num_users` users. Missing contributions count as 0."""
    if num_users is None:
        num_users = attributions.select("user_id").distinct().count()
    means = attributions.groupBy("feature").agg(
        F.expr(
            f"coalesce(sum(abs(contribution)), 0) / {max(num_users, 1)} AS mean_abs_contribution"
        )
    )
    ranked = add_row_numbers(
        means, [F.round("mean_abs_contribution", 12).desc(), "feature"]
    )
    return add_driver_labels(ranked, phrases).selectExpr(
        "int(position) AS importance_rank",
        "feature",
        "driver_label",
        "mean_abs_contribution",
    )


def compute_contributions_by_decile(attributions: DataFrame) -> DataFrame:
    """Aggregate contributions by decile of each feature's `value`. Ties take the decile of the first tied row."""
    per_value = attributions.groupBy("feature", "value").agg(
        F.expr("count(*) AS users"),
        F.expr("sum(contribution) AS pushes"),
        F.expr("min(contribution) AS least"),
        F.expr("max(contribution) AS most"),
    )
    return (
        add_running_totals(per_value, ["users"], ["value"], ["feature"])
        .groupBy(
            "feature",
            F.expr("int(10 * (users_so_far - users) DIV users_total + 1) AS decile"),
        )
        .agg(
            F.expr("sum(users) AS users"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("min(least) AS min_contribution"),
            F.expr("sum(pushes) / sum(users) AS mean_contribution"),
            F.expr("max(most) AS max_contribution"),
        )
    )


def sample_users(
    attributions: DataFrame, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Return all rows for `sample_size` users, sampled deterministically by a seeded hash of the user ID."""
    user_hash = F.md5(F.concat(F.lit(f"{seed}:"), "user_id"))
    sampled_users = (
        attributions.select("user_id")
        .distinct()
        .orderBy(user_hash, "user_id")
        .limit(sample_size)
    )
    return attributions.join(broadcast_if_small(sampled_users), "user_id", "left_semi")


def compute_explanation_coverage(
    alerts: DataFrame, attributions: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Count alerts per risk level and main driver, including how many have a full set of positive drivers."""
    main_drivers = (
        select_top_contributions(attributions)
        .selectExpr(
            "*", "count_if(contribution > 0) OVER (PARTITION BY user_id) AS pushes"
        )
        .filter("driver_rank = 1")
    )
    return (
        alerts.select("user_id", "predicted_risk_label")
        .join(add_driver_labels(main_drivers, phrases), "user_id", "left")
        .groupBy(
            "predicted_risk_label",
            F.coalesce("driver_label", F.lit(NO_DRIVER_TEXT)).alias("main_driver"),
        )
        .agg(
            F.expr("count(*) AS alerts"),
            F.expr(
                "count(*) / sum(count(*)) OVER (PARTITION BY predicted_risk_label) AS level_share"
            ),
            F.expr(f"count_if(pushes = {DRIVERS_PER_USER}) AS fully_explained"),
            F.expr("avg(contribution) AS mean_contribution"),
        )
    )


def _match_phrases_by_prefix(features: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match features to phrases with an equi-join on the full name and every underscore-delimited prefix."""
    prefixes = "transform(sequence(1, size(split(feature, '_'))), words -> substring_index(feature, '_', words))"
    precedence = "struct(feature_key != feature, list_order, feature_key)"
    return (
        features.selectExpr("feature", f"explode({prefixes}) AS feature_key")
        .join(phrases, "feature_key")
        .groupBy("feature")
        .agg(F.expr(f"min_by(driver_label, {precedence}) AS driver_label"))
    )
