from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from logweir.session import temporary_settings
from logweir.sources import scratch
from logweir.sources.scratch import (
    lookup_table,
    materialize,
    scratch_path,
    short_lived_steps,
)
from tests.plan_text import physical_plan


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_short_lived_steps_are_removed_early(spark):
    def materialize_step() -> Path:
        return Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)

    with short_lived_steps():
        short_lived_file = materialize_step()
    assert materialize_step().exists() and not short_lived_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(spark, "step")


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (10, False)])
def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", limit)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(spark.range(9).join(lookup_table(spark.range(3)), "id"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast
