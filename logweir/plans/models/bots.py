"""Classify clients as bots or humans with a model trained on operator-assigned labels."""

import uuid
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, struct, try_divide, when

from logweir.functions.numbers import sum_if
from logweir.plans.models.profiles import build_address_profiles
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import materialize, scratch_path
from logweir.sources.table import Table

DEFAULT_TEST_FROM = datetime(2025, 3, 24, tzinfo=timezone.utc)
BOT_THRESHOLD = 0.5

MODEL_METRICS_SCHEMA = (
    "model_path STRING, data_split STRING, bots BIGINT, people BIGINT, roc_auc DOUBLE, "
    "precision DOUBLE, recall DOUBLE"
)

_SCORE_BINS = 100_000


def get_latest_labels(labels: DataFrame, test_from: datetime) -> DataFrame:
    """Return each address's latest non-null ``verdict`` and ``data_split``; ties resolve to bot."""
    latest = F.max(struct("reviewed_at", "is_bot"))
    split = when(latest["reviewed_at"] < test_from, "train").otherwise("test")
    labels_by_ip = labels.where("is_bot IS NOT NULL").groupBy("ip")
    return labels_by_ip.agg(
        latest["is_bot"].alias("verdict"), split.alias("data_split")
    )


def train_model(training_data: DataFrame, model_path: str) -> None:
    """Fit a regularised logistic regression of ``verdict`` on ``features`` and save it."""
    labelled = training_data.select(
        "features", col("verdict").cast("double").alias("label")
    )
    LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(labelled).save(
        model_path
    )


def score_addresses(addresses: DataFrame, model_path: str) -> DataFrame:
    """Add ``bot_score``, the saved model's probability that the address is a bot."""
    predictions = LogisticRegressionModel.load(model_path).transform(addresses)
    return predictions.withColumn("bot_score", vector_to_array(col("probability"))[1])


def compute_model_metrics(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, precision and recall per split from a histogram of the scores."""
    score_bin = floor(col("bot_score") * _SCORE_BINS).alias("bin")
    histogram = (
        scored.where("verdict IS NOT NULL")
        .groupBy("data_split", score_bin)
        .agg(
            count_if("verdict").alias("bot"), count_if(~col("verdict")).alias("person")
        )
    )
    cumulative_negatives = F.sum("person").over(
        Window.partitionBy("data_split").orderBy("bin")
    )
    is_flagged = col("bin") >= BOT_THRESHOLD * _SCORE_BINS
    positives = F.sum("bot")
    negatives = F.sum("person")
    true_positives = sum_if(is_flagged, "bot")
    return (
        histogram.withColumn(
            "wins", col("bot") * (cumulative_negatives - col("person") / 2)
        )
        .groupBy("data_split")
        .agg(
            positives.alias("bots"),
            negatives.alias("people"),
            try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
            try_divide(
                true_positives, true_positives + sum_if(is_flagged, "person")
            ).alias("precision"),
            try_divide(true_positives, positives).alias("recall"),
        )
    )


def model_metrics_table(spark: SparkSession, work_dir: str) -> Table:
    """Return the table of saved model paths and their training and test metrics."""
    return Table(spark, f"{work_dir}/quality", MODEL_METRICS_SCHEMA)


def classify_bot_addresses(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    test_from: datetime = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Score every address with a model trained on the labels assigned before ``test_from``.

    Later labels are held out for evaluation. If the training set is empty, all scores are 0.
    """
    work_dir = work_dir or scratch_path(spark, "bots")
    profiles = build_address_profiles(read_dataset(spark, data_dir, "access_points"))
    labels = get_latest_labels(
        read_dataset(spark, data_dir, "address_labels"), test_from
    )
    feature_columns = [
        column for column in profiles.columns if column not in ("ip", "requests")
    ]
    addresses = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(
        materialize(profiles.join(labels, "ip", "left").fillna({"data_split": "none"}))
    )

    training_data = addresses.where("data_split = 'train'")
    if training_data.isEmpty():
        scored = addresses.withColumn("bot_score", lit(0.0))
    else:
        model_path = f"{work_dir}/models/{uuid.uuid4().hex}"
        train_model(training_data, model_path)
        scored = score_addresses(addresses, model_path)
        metrics = compute_model_metrics(scored).withColumn(
            "model_path", lit(model_path)
        )
        model_metrics_table(spark, work_dir).append(metrics)
    is_bot = (col("bot_score") >= BOT_THRESHOLD).alias("predicted_bot")
    return scored.select("ip", "verdict", "data_split", "requests", "bot_score", is_bot)
