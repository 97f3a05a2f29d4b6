import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq

from logweir.llm import sharding
from logweir.llm.queries import balanced_shards
from logweir.llm.sharding import assign_shards, place, write_shards
from tests.compare import tuples
from tests.llm.made_up import documents, edge_case_rows, generate_text


def spread(assignments, column: str) -> float:
    loads = assignments.assign(rows=1).groupby("shard")[column].sum()
    return (loads.max() - loads.min()) / loads.mean()


def has_contiguous_slots(assignments) -> bool:
    slots_by_shard = assignments.groupby("shard").slot
    return all(sorted(slots) == list(range(len(slots))) for _, slots in slots_by_shard)


def test_places_item_in_shard_with_most_capacity_in_its_dimension():
    items = np.array([[3.0, 0], [0, 3], [1, 1]])
    capacities = np.array([[4.0, 9], [8, 1]])
    assert place(items, capacities).tolist() == [1, 0, 0]


def test_balances_all_dimensions_across_partitions_with_many_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "GROUPS_PER_LANE", 500)
    monkeypatch.setattr(sharding, "LARGE_GROUPS_PER_SHARD", 10)
    rng = Random(1)
    texts = [
        generate_text(rng, int(rng.lognormvariate(3.5, 1))) + str(n)
        for n in range(2000)
    ]
    texts += (
        ["y" * size for size in range(200, 500)]
        + texts[:100]
        + [generate_text(rng, 50)] * 1200
    )
    docs = documents(spark, list(enumerate(texts)))
    assignments = assign_shards(docs, 8).toArrow().to_pandas()

    assert sorted(assignments.doc_id) == list(
        range(len(texts))
    ) and has_contiguous_slots(assignments)
    assert spread(assignments, "size") < 0.01
    assert max(spread(assignments, "n_words"), spread(assignments, "rows")) < 0.05
    groups = assignments.groupby("text_crc32").shard.agg(["size", "nunique"])
    assert groups["size"][groups["nunique"] > 1].tolist() == [1200]


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark):
    docs = documents(spark, edge_case_rows())
    assignments, coalesced = (
        assign_shards(df, 40).toArrow() for df in (docs, docs.coalesce(1))
    )
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _ in edge_case_rows()]
    expected = Counter(
        (i, len(c) + 16, len(c.split()), zlib.crc32(c)) for i, c in contents
    )
    assert Counter(row[:4] for row in tuples(assignments)) == expected
    assert has_contiguous_slots(assignments.to_pandas())
    assert Counter(tuples(coalesced)) == Counter(tuples(assignments))


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, edge_case_rows()), str(tmp_path / "shards"), 3)
    shards = [
        pq.read_table(sorted(path.glob("*.parquet")))
        for path in tmp_path.glob("*/shard=*")
    ]
    assert Counter(row[:3] for shard in shards for row in tuples(shard)) == Counter(
        edge_case_rows()
    )
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)


def test_sample_is_split_into_forty_size_balanced_shards(spark, sample_dir):
    assignments = balanced_shards(spark, sample_dir).toArrow().to_pandas()
    assert set(assignments.shard) == set(range(40)) and set(assignments.law) == {
        "bytes"
    }
    assert spread(assignments, "size") < 0.05 and has_contiguous_slots(assignments)


def test_empty_input_returns_no_rows(spark):
    assert tuples(assign_shards(documents(spark, []), 3)) == []
