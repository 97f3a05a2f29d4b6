"""Evaluate models on held-out data or on synthetic traffic with known ground truth."""

import os
from random import Random

import numpy as np
import pytest

from logweir import jobs
from logweir.plain_sql import get_plain_sql
from logweir.plans.models.behaviour import FEATURES, cluster_table
from logweir.plans.models.bots import model_metrics_table
from tests.compare import assert_same_rows, run_sql, tuples
from tests.rows import at, make_message, make_point, record, write_datasets

BOT_VERDICTS_SQL = get_plain_sql(
    jobs.classify_bot_addresses, "verdicts_and_refusal_shares"
)
BEHAVIOUR_FEATURES_SQL = get_plain_sql(
    jobs.cluster_client_behaviour, "behaviour_features"
)
LAST_DAY_BASELINE_SQL = get_plain_sql(
    jobs.forecast_hourly_traffic, "last_day_and_baseline"
)


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out_roc_auc(addresses) -> float:
    rows = [row for row in addresses.to_pylist() if row["data_split"] == "test"]
    bot_scores, human_scores = (
        [r["bot_score"] for r in rows if r["verdict"] is v] for v in (True, False)
    )
    return (np.sign(np.subtract.outer(bot_scores, human_scores)).mean() + 1) / 2


def test_bot_classifier_outperforms_refusal_rate_baseline(spark, large_dir, work_dir):
    scored = jobs.classify_bot_addresses(spark, large_dir, work_dir).toArrow()
    baseline = run_sql(BOT_VERDICTS_SQL, large_dir)
    assert_same_rows(scored.select(range(4)), baseline.select(range(4)))
    assert held_out_roc_auc(scored) > held_out_roc_auc(baseline)

    metrics = (
        model_metrics_table(spark, work_dir).read().where("data_split = 'test'").first()
    )
    assert metrics.roc_auc == pytest.approx(held_out_roc_auc(scored), abs=1e-3)
    assert os.path.isdir(metrics.model_path)


def test_held_out_labels_do_not_leak_into_bot_scores(spark, tmp_path):
    points = [
        make_point(n, ip=f"10.0.0.{n}", status="404" if n % 2 else "200")
        for n in range(20)
    ]

    def get_scores(name: str, held_out_is_bot: bool) -> dict:
        train_labels = [{"reviewed_at": at(), "is_bot": n % 2 == 1} for n in range(10)]
        test_labels = [{"reviewed_at": at(days=5), "is_bot": held_out_is_bot}] * 10
        labels = [
            label | {"ip": row["ip"]}
            for label, row in zip(train_labels + test_labels, points)
        ]
        data_dir = write_datasets(
            tmp_path / name, access_points=points, address_labels=labels
        )
        return dict(
            tuples(
                jobs.classify_bot_addresses(spark, data_dir).select("ip", "bot_score")
            )
        )

    scores = get_scores("all bots", True)
    assert scores == pytest.approx(get_scores("all people", False))
    assert [scores[row["ip"]] > 0.5 for row in points] == [
        n % 2 == 1 for n in range(20)
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_addresses_are_assigned_to_nearest_centroid(spark, request, data, work_dir):
    data_dir = request.getfixturevalue(data)
    clustered = jobs.cluster_client_behaviour(spark, data_dir, work_dir).toArrow()
    assert_same_rows(
        clustered.drop_columns("cluster_id"), run_sql(BEHAVIOUR_FEATURES_SQL, data_dir)
    )

    features = np.column_stack([clustered[name] for name in FEATURES])
    cluster_ids = clustered["cluster_id"].to_numpy()
    centroids = np.array(
        [features[cluster_ids == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_ids = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_ids == cluster_ids).mean() >= 0.95

    saved_clusters = np.array(sorted(tuples(cluster_table(spark, work_dir).read())))
    assert saved_clusters[:, 1] == pytest.approx(np.bincount(cluster_ids))
    assert saved_clusters[:, 2:] == pytest.approx(centroids)


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_forecast_mae_is_within_tolerance_of_hourly_mean_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    forecast = jobs.forecast_hourly_traffic(spark, data_dir).toArrow()
    assert_same_rows(
        forecast.drop_columns("predicted"), run_sql(LAST_DAY_BASELINE_SQL, data_dir)
    )
    actual, baseline, predicted = (forecast[column].to_numpy() for column in (2, 3, 4))
    assert (predicted >= 0).all()
    assert abs(predicted - actual).mean() <= 1.15 * abs(baseline - actual).mean() + 0.5


def test_forecast_is_robust_to_spikes_and_excludes_target_day_from_training(
    spark, tmp_path
):
    def get_noon_forecast(last_day_count: int):
        daily_counts = [10] * 4 + [500] + [10] * 4 + [last_day_count]
        points = [
            make_point(0, at(days=day))
            for day, count in enumerate(daily_counts)
            for _ in range(count)
        ]
        data_dir = write_datasets(tmp_path / str(last_day_count), access_points=points)
        return jobs.forecast_hourly_traffic(spark, data_dir).where("actual > 0").first()

    forecast = get_noon_forecast(10)
    assert forecast.baseline > 60 and forecast.predicted == pytest.approx(10, abs=2)
    assert get_noon_forecast(900).predicted == forecast.predicted


def test_route_templates_learn_path_variables_except_from_scanner_traffic(
    spark, tmp_path
):
    rng = Random(1)

    def make_word() -> str:
        return "".join(rng.choices("abcdefgh", k=8))

    served_paths = ["/", "/about", "/help", "/user/me"] * 60
    for number in range(40):
        token = f"{rng.getrandbits(40):x}f"
        served_paths += [
            f"/user/{make_word()}",
            f"/user/{make_word()}/list/{make_word()}",
            f"/media/{token}.png",
        ]
        served_paths += [f"/entry/{number}"]
    points = [make_point(0, url=path) for path in served_paths]
    points += [
        make_point(0, url=f"/admin/{make_word()}", status="404") for _ in range(200)
    ]
    points += [
        make_point(0, url="/login", status=status) for status in ["200"] + ["401"] * 59
    ]

    templates_df = jobs.learn_route_templates(
        spark, write_datasets(tmp_path, access_points=points)
    )
    assert dict(
        tuples(templates_df.where("is_served").select("template", "requests"))
    ) == {
        **dict.fromkeys(["/", "/about", "/help", "/user/me", "/login"], 60),
        **dict.fromkeys(["/user/:name", "/user/:name/list/:name"], 40),
        **dict.fromkeys(["/media/:token.png", "/entry/:id"], 40),
    }
    assert (
        tuples(templates_df.where("NOT is_served").select("variables")) == [(0,)] * 200
    )


def test_injected_anomalies_score_higher_than_normal_requests(
    spark, tmp_path, work_dir
):
    history = [
        make_point(n, url=f"/entry/{n}?page=1", byte_count=5000 + n) for n in range(400)
    ]
    history += [
        make_point(n, url="/login", method="POST", status="302") for n in range(100)
    ]
    history += [
        make_point(n, url="/.env", status="404", byte_count=5100) for n in range(100)
    ]
    normal_request = {"url": "/entry/7777?page=9", "byte": "5100"}
    anomalies = {
        "template": {"url": "/.env", "status": "404"},
        "method": {"method": "POST"},
        "parameters": {"url": "/entry/1?cmd=ls"},
        "spelling": {"url": "/entry/1?page=1'%20OR%201"},
        "status": {"status": "302"},
        "size": {"byte": "100"},
    }
    requests = [normal_request] * 50 + [
        normal_request | overrides for overrides in anomalies.values()
    ]
    messages = [
        make_message(n, record(**request), "user_avro")
        for n, request in enumerate(requests)
    ]
    data_dir = write_datasets(
        tmp_path, access_points=history, encoded_messages=messages * 2
    )

    scored = (
        jobs.score_unusual_requests(spark, data_dir, work_dir)
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.is_unusual for row in scored] == [False] * 50 + [True] * len(anomalies)
    assert [row.main_cause for row in scored[50:]] == list(anomalies)

    messages_only_dir = write_datasets(tmp_path / "later", encoded_messages=messages)
    saved_model_scores_df = jobs.score_unusual_requests(
        spark, messages_only_dir, work_dir
    )
    assert saved_model_scores_df.orderBy("msg_offset").collect() == scored
