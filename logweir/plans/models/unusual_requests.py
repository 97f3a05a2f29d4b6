"""Anomaly scoring of new requests against a service's request history.

Each request is reduced to a feature vector: route template, method, parameter names, URL lexical
features, status and size bucket. The model is a small Bayesian network over these features,
estimated from counts, and the score is the vector's surprisal in bits. A common status combined
with a size that never occurs with it is therefore also anomalous.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    expr,
    floor,
    log2,
    octet_length,
    percentile,
    signum,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from logweir.functions.http import query_param_names, url_query, url_route
from logweir.operators.messages import accepted, validate_records
from logweir.operators.skew import salted_join
from logweir.plans.models.route_templates import (
    VARIABLE_SLOT_SCHEMA,
    apply_templates,
    learn_templates,
    aggregate_route_usage,
)
from logweir.schemas import COORDINATES
from logweir.sources.datasets import read_dataset
from logweir.sources.scratch import lookup_table, materialize, scratch_path
from logweir.sources.table import Table

# Maps each feature to the features that its probability is conditioned on.
FEATURE_DEPENDENCIES = {
    "template": ["topic"],
    "method": ["topic", "template"],
    "parameters": ["topic", "template"],
    "spelling": ["topic", "template"],
    "status": ["topic", "template", "method"],
    "size": ["topic", "template", "method", "status"],
}
FEATURE_COLUMNS = ["topic", *FEATURE_DEPENDENCIES]

_RAW_FEATURE_COLUMNS = [
    "topic",
    "route",
    "method",
    "parameters",
    "spelling",
    "status",
    "size",
]
_CONTEXT_KEY = ["part", "given"]

# Additive smoothing, so that an unseen value gets a high but finite score.
PSEUDO_COUNT = 0.1
# Assumed number of unseen values per feature. Without them, any value would look normal on a
# route that was never seen.
UNSEEN_VALUES = 8

# Characters that injection attacks need but ordinary URLs do not.
_SPECIAL_CHARACTER_PATTERN = r"[^\w/:.,?&=#~+-]"


def _with_features(requests: DataFrame) -> DataFrame:
    """Add the ``route``, ``parameters``, ``spelling`` and ``size`` features.

    ``spelling`` combines the URL's length bucket with a flag for special characters. Each length
    or size bucket is four times as wide as the previous one.
    """
    length_bucket = floor(log2(octet_length("url") + 1) / 2)
    size = col("byte_count")
    size_bucket = when(size > 0, floor(log2(size) / 2) + 1).otherwise(signum(size))
    param_names = array_join(sort_array(query_param_names(url_query())), "&")
    return requests.withColumns(
        {
            "route": url_route(),
            "parameters": when(col("url").contains("?"), param_names).otherwise(""),
            "spelling": concat_ws(
                " ", length_bucket, col("url").rlike(_SPECIAL_CHARACTER_PATTERN)
            ),
            "size": size_bucket.cast("int").cast("string"),
        }
    )


def _explode_factors(features: DataFrame) -> DataFrame:
    """Unpivot to one row per feature, with its ``value`` and conditioning values (``given``)."""
    factors = ", ".join(
        f"'{feature}', array({', '.join(parents)}), {feature}"
        for feature, parents in FEATURE_DEPENDENCIES.items()
    )
    return features.selectExpr(
        "*", f"stack({len(FEATURE_DEPENDENCIES)}, {factors}) AS (part, given, value)"
    )


class RequestModel:
    """Model of each service's normal requests, persisted as tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        context_schema = "part STRING, given ARRAY<STRING>"
        self.slots = Table(spark, f"{path}/slots", VARIABLE_SLOT_SCHEMA)
        self.values = Table(
            spark, f"{path}/values", f"{context_schema}, value STRING, times BIGINT"
        )
        self.contexts = Table(
            spark, f"{path}/contexts", f"{context_schema}, total BIGINT, known BIGINT"
        )
        self.limits = Table(
            spark, f"{path}/limits", "topic STRING, highest_normal DOUBLE"
        )

    def is_fitted(self) -> bool:
        """Return whether a fit completed. ``fit`` clears ``limits`` first and writes it last."""
        return not self.limits.is_empty()

    def fit(self, history: DataFrame, threshold_quantile: float = 0.99) -> None:
        """Fit on requests to served routes only, so that scanners cannot poison the model.

        A request is unusual if it scores above its service's ``threshold_quantile`` in training.
        """
        self.limits.replace(self.limits.folders(), None)
        request_count = count("*").alias("seen")
        raw_counts = materialize(
            _with_features(history).groupBy(*_RAW_FEATURE_COLUMNS).agg(request_count)
        )
        routes, slots = learn_templates(aggregate_route_usage(raw_counts))
        self.slots.overwrite(slots)

        served_routes = routes.where("served > 0").select("topic", "route", "template")
        training_data = salted_join(
            raw_counts, served_routes, ["topic", "route"], _RAW_FEATURE_COLUMNS
        )
        features = materialize(
            training_data.groupBy(*FEATURE_COLUMNS).agg(F.sum("seen").alias("seen"))
        )
        by_value = _explode_factors(features).groupBy(*_CONTEXT_KEY, "value")
        self.values.overwrite(by_value.agg(F.sum("seen").alias("times")))
        totals = F.sum("times").alias("total"), count("*").alias("known")
        self.contexts.overwrite(self.values.read().groupBy(*_CONTEXT_KEY).agg(*totals))
        # Scores have two decimals, so the exact percentile buffers a few thousand values per topic.
        threshold = percentile("score", threshold_quantile, col("seen")).alias(
            "highest_normal"
        )
        self.limits.overwrite(self._scored(features).groupBy("topic").agg(threshold))

    def score(self, requests: DataFrame) -> DataFrame:
        """Add ``template``, ``score``, ``main_cause`` and ``is_unusual`` to new requests.

        Scoring does not update the model, so a request flood cannot shift the baseline.
        """
        featurized = materialize(_with_features(requests))
        raw_counts = materialize(featurized.groupBy(*_RAW_FEATURE_COLUMNS).count())
        templates = apply_templates(
            raw_counts.select("topic", "route").distinct(), self.slots.read()
        )
        features = salted_join(
            raw_counts.drop("count"),
            templates,
            ["topic", "route"],
            _RAW_FEATURE_COLUMNS,
        )
        scored = self._scored(materialize(features)).join(
            self.limits.read(), "topic", "left"
        )
        predictions = scored.withColumn(
            "is_unusual", expr("nvl(score > highest_normal, true)")
        )
        joined = salted_join(
            featurized,
            lookup_table(predictions),
            _RAW_FEATURE_COLUMNS,
            requests.columns,
            sizes=raw_counts,
        )
        return joined.select(
            *requests.columns, "template", "score", "main_cause", "is_unusual"
        )

    def _scored(self, features: DataFrame) -> DataFrame:
        """Add ``score`` and ``main_cause`` (the highest-surprisal feature) to distinct rows."""
        factors = with_counts = _explode_factors(features)
        for table, join_keys in [
            (self.values, [*_CONTEXT_KEY, "value"]),
            (self.contexts, _CONTEXT_KEY),
        ]:
            key_counts = factors.groupBy(*join_keys).count()
            with_counts = salted_join(
                with_counts,
                table.read(),
                join_keys,
                features.columns,
                "left",
                key_counts,
            )
        cardinality = zeroifnull("known") + UNSEEN_VALUES
        smoothed_total = zeroifnull("total") + PSEUDO_COUNT * cardinality
        surprisal = log2(smoothed_total / (zeroifnull("times") + PSEUDO_COUNT))
        return with_counts.groupBy(*features.columns).agg(
            F.round(F.sum(surprisal), 2).alias("score"),
            F.max(struct(surprisal, "part"))["part"].alias("main_cause"),
        )


def score_unusual_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, refit: bool = False
) -> DataFrame:
    """Score each accepted message of the encoded topics against the requests in the store.

    The store is read only if the work folder has no fitted model yet or ``refit`` is set.
    """
    model = RequestModel(
        spark, f"{work_dir or scratch_path(spark, 'unusual')}/request_model"
    )
    if refit or not model.is_fitted():
        model.fit(read_dataset(spark, data_dir, "access_points"))
    output_columns = [*COORDINATES, "ip", "method", "url", "status", "byte_count"]
    records = accepted(
        validate_records(read_dataset(spark, data_dir, "encoded_messages"))
    )
    return model.score(records.select(*output_columns).distinct())
