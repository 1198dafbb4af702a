"""Predict downgrades with a logistic regression on each user's activity before a cutoff."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialize
from starlathe.functions.text import matches
from starlathe.operators.running import running_sum_rows
from starlathe.plans.clickstream.reports import DOWNGRADE_PAGE

# Pages that suggest a user is having problems or considering a downgrade.
FRICTION_PAGES = ("Downgrade", "Help", "Error")

# Users whose id ends in one of these digits are held out for testing.
TEST_DIGITS = ("0", "5")


def build_user_histories(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return pre-cutoff event counts and a post-cutoff ``label`` for each user active before the cutoff (UTC)."""
    page = F.col("page")
    is_before_cutoff = F.col("ts") < int(
        cutoff.replace(tzinfo=cutoff.tzinfo or UTC).timestamp() * 1000
    )
    valid_events = events.where(
        F.col("ts").isNotNull() & matches(F.col("user_id"), "[0-9]+")
    )
    histories = valid_events.groupBy("user_id").agg(
        (F.count_if(~is_before_cutoff & (page == DOWNGRADE_PAGE)) > 0)
        .cast("int")
        .alias("label"),
        F.count_if(is_before_cutoff).alias("events"),
        F.count_if(is_before_cutoff & (F.col("level") == "paid")).alias("paid_events"),
        F.count_if(is_before_cutoff & page.isin(*FRICTION_PAGES)).alias("friction"),
        F.count_if(is_before_cutoff & (page == DOWNGRADE_PAGE)).alias("downgrades"),
    )
    return histories.where(F.col("events") > 0).withColumn(
        "is_test", F.substring("user_id", -1, 1).isin(*TEST_DIGITS)
    )


def score_users(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each user's history with the predicted downgrade ``risk``. Test users are scored but never trained on."""
    histories = materialize(build_user_histories(events, cutoff))
    user_features = histories.withColumn(
        "features", array_to_vector(F.array(*_feature_columns()))
    )
    training_set = user_features.where(~F.col("is_test"))

    (base_rate,) = training_set.agg(F.avg("label")).first()
    if base_rate in (None, 0, 1):
        return histories.withColumn("risk", F.lit(base_rate or 0.0))

    # The intercept is not regularised, which keeps the mean predicted risk at the base downgrade rate.
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(training_set)
    return model.transform(user_features).select(
        *histories.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def evaluate_on_test_set(scored_users: DataFrame) -> DataFrame:
    """Compute the test-set AUC of the predicted ``risk`` and of the ``friction`` page count as a baseline.

    ``auc`` is the exact area under the ROC curve: the probability that a user who downgrades scores higher than one
    who does not, with ties counting as half. It is null unless both classes are present.
    """
    test_set = scored_users.where("is_test").select(
        "label", "risk", F.col("friction").cast("double")
    )
    positives = F.col("leaving")
    negatives = F.col("staying")
    counts_by_score = (
        test_set.unpivot("label", ["risk", "friction"], "ranked_by", "score")
        .groupBy("ranked_by", "score")
        .agg(
            F.sum("label").alias("leaving"), F.sum(1 - F.col("label")).alias("staying")
        )
    )
    cumulative_counts = running_sum_rows(
        counts_by_score, "staying_so_far", negatives, ["score"], ["ranked_by"]
    )
    mann_whitney_u = F.sum(positives * (F.col("staying_so_far") - negatives / 2))
    return cumulative_counts.groupBy("ranked_by").agg(
        F.sum(positives + negatives).alias("users"),
        F.sum(positives).alias("downgraders"),
        F.try_divide(
            mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )


def _feature_columns() -> list[Column]:
    """Return the model features. Counts are log-scaled so that a high-volume shared account cannot dominate the fit."""
    return [
        F.log1p("friction"),
        F.log1p("events"),
        F.log1p("downgrades"),
        F.col("friction") / F.col("events"),
        F.col("paid_events") / F.col("events"),
    ]
