from collections import Counter, defaultdict
from random import Random
from statistics import mean, pvariance

import pytest
from pyspark.sql.functions import col, length, lit

from logweir.llm.mixing import Mix, MixSettings, permuted
from logweir.llm.queries import cycled_weights
from tests.compare import tuples
from tests.llm.made_up import documents, edge_case_rows, generate_text
from tests.plan_text import physical_plan

SETTINGS = MixSettings(block_words=32, shard_blocks=50)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def reference_mix_targets(rows: list[tuple]) -> dict[str | None, float]:
    """Allocate the word budget by weight, cap each source at three epochs and redistribute the excess."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = rng.choices(["web", "code", "news", "", "talk"], [60, 20, 9, 2, 5], k=500)
    generated_rows = [
        (n, generate_text(rng, rng.randrange(200)), source)
        for n, source in enumerate(sources)
    ]
    return [*generated_rows, (900, " ", "void"), *edge_case_rows()]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))


@pytest.fixture(scope="module")
def mix(docs):
    return Mix(docs, cycled_weights(), SETTINGS)


@pytest.fixture(scope="module")
def usage(mix):
    return tuples(mix.usage())


def test_each_source_meets_target_to_nearest_word(mix, rows, usage):
    targets = {source: target for source, *_, target in tuples(mix.targets())}
    assert targets == pytest.approx(reference_mix_targets(rows))
    assert Counter(row[:2] for row in usage) == Counter(
        (r[0], len(words(r[1]))) for r in rows
    )
    sampled_counts = Counter()
    for _, doc_size, source_size, target, num_sampled in usage:
        epochs = round(target) // max(source_size, 1)
        assert epochs * doc_size <= num_sampled <= min(epochs + 1, 3) * doc_size
        sampled_counts[source_size, target] += num_sampled
    assert all(
        abs(num_sampled - target) <= 0.5
        for (_, target), num_sampled in sampled_counts.items()
    )


def test_mix_is_independent_of_input_partitioning(docs, usage):
    usage_df = Mix(docs.repartition(5, "text"), cycled_weights(), SETTINGS).usage()
    assert "Python" not in physical_plan(usage_df)
    assert Counter(tuples(usage_df)) == Counter(usage)


def test_blocks_are_full_and_shards_vary_like_multinomial_draws(mix, rows):
    blocks = tuples(
        mix.blocks().groupBy("shard", "source", "epoch", "draw").sum("n_words")
    )
    partial_block_counts = Counter(
        (source, epoch) for _, source, epoch, _, size in blocks if size != 32
    )
    assert (
        max(size for *_, size in blocks) == 32
        and max(partial_block_counts.values()) == 1
    )

    web_fraction = mean(source == "web" for _, source, *_ in blocks)
    web_blocks_per_shard = Counter(
        shard for shard, source, *_ in blocks if source == "web"
    )
    first_shard_counts = [web_blocks_per_shard[shard] for shard in range(40)]
    assert mean(first_shard_counts) == pytest.approx(50 * web_fraction, rel=0.15)
    assert pvariance(first_shard_counts) == pytest.approx(
        50 * web_fraction * (1 - web_fraction), rel=0.6
    )


def test_mixed_documents_contain_sampled_words(mix, docs, rows, usage):
    mixed_df = mix.documents()
    assert mixed_df.dtypes == docs.dtypes
    original_words = defaultdict(list)
    actual_counts = Counter()
    expected_counts = Counter()
    for doc_id, text, _ in rows:
        original_words[doc_id] += words(text)
    for doc_id, text, *_, n_chars in tuples(mixed_df):
        remaining = iter(original_words[doc_id])
        assert all(word in remaining for word in words(text)) and n_chars == len(text)
        actual_counts[doc_id] += len(words(text))
    for doc_id, *_, num_sampled in usage:
        expected_counts[doc_id] += num_sampled
    assert actual_counts == expected_counts


@pytest.mark.parametrize("size", [1, 2, 97, 1024])
def test_index_permutations_are_one_to_one_and_differ_by_key(spark, size):
    permutations = (permuted(col("id"), lit(size), lit(key)).alias(key) for key in "ab")
    first, second = zip(*tuples(spark.range(size).select(*permutations)))
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 10 or sum(a == b for a, b in zip(first, second)) < 8


@pytest.mark.parametrize("wordless", [[], [(1, None, None), (2, "", "web")]])
def test_corpus_without_words_produces_empty_mix(spark, wordless):
    actual = tuples(Mix(documents(spark, wordless), cycled_weights()).usage())
    assert sorted(actual) == [(doc_id, 0, 0, 0.0, 0) for doc_id, *_ in wordless]
