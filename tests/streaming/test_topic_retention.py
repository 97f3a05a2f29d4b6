"""Tests for retention on the topics that the ingest stages consume."""

from datetime import timedelta

import pytest

from logweir.plans.upkeep.retention import trim_live_topics
from logweir.plans.upkeep.topic_cycle import ingest_and_trim
from logweir.schemas import MESSAGE_SCHEMA
from logweir.sources.folders import Folder
from logweir.sources.table import list_obsolete_folders
from logweir.sources.topics import FolderTopics
from logweir.streaming.deployment import Deployment
from tests.compare import frame, tuples
from tests.crashes import StagedCrash, start_new_run
from tests.rows import at, line, make_message

ONE_DAY = timedelta(days=1)


def offsets(df) -> list[int]:
    return sorted(offset for (offset,) in tuples(df.select("msg_offset")))


@pytest.fixture
def raw(spark, work_dir):
    """Return raw topics with offset N sent at hour N, published in two batches (0-5 and 6-17)."""
    topics = FolderTopics(spark, f"{work_dir}/raw_messages")
    for hours in (range(6), range(6, 18)):
        publish(topics, hours)
    return topics


def publish(topics: FolderTopics, hours: range) -> None:
    messages = [make_message(hour, line(), time=at(hours=hour)) for hour in hours]
    topics.publish(frame(topics.spark, messages, MESSAGE_SCHEMA))


def test_trims_expired_messages_without_losing_or_duplicating_points(
    spark, work_dir, raw
):
    deployment = Deployment(spark, work_dir, raw, routes={"user": "user_avro"})
    ingest_and_trim(deployment, at(hours=10) + ONE_DAY)
    for topics in (raw, deployment.encoded):
        assert offsets(topics.table.read_disk()) == list(range(10, 18))

    publish(raw, range(18, 30))
    ingest_and_trim(deployment, at(hours=29) + ONE_DAY)
    assert offsets(raw.table.read_disk()) == offsets(deployment.encoded.read()) == [29]
    assert offsets(deployment.store.points.read()) == list(range(30))


def test_new_consumer_reads_retained_messages_after_interrupted_trim(
    spark, work_dir, raw, monkeypatch
):
    original_replace_file = Folder.replace_file

    def replace_then_crash(*args):
        original_replace_file(*args)
        raise StagedCrash

    with monkeypatch.context() as patch, pytest.raises(StagedCrash):
        patch.setattr(Folder, "replace_file", replace_then_crash)
        trim_live_topics(raw, at(hours=12) + ONE_DAY)
    trim_live_topics(raw, at(hours=12) + ONE_DAY)
    deployment = Deployment(spark, work_dir, raw, routes={"user": "user_avro"})
    deployment.ingest()
    assert offsets(deployment.store.points.read()) == list(range(12, 18))


def test_messages_from_previous_run_expire_at_folder_granularity(raw, monkeypatch):
    start_new_run(monkeypatch)
    trim_live_topics(raw, at(hours=10) + ONE_DAY)
    assert offsets(raw.read()) == list(range(6, 18))
    assert offsets(raw.table.read_disk()) == list(range(18))
    assert list_obsolete_folders(raw.table.root) == [f"{raw.path}/version=1/topic=user"]
