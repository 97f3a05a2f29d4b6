"""Mix sources according to target weights, in blocks of a fixed number of words.

1. Each source gets a target proportional to its weight. No source is repeated more than
   ``max_epochs`` times; any shortfall is redistributed among the other sources.
2. Each source's documents are concatenated in pseudorandom order and split into blocks.
3. A source is sampled for every slot of an output shard, so per-shard counts are multinomial. Draws
   beyond a source's target are discarded, and extra trailing shards make up any deficit. Each
   source therefore meets its target to the nearest word.
4. A source's n-th draw is mapped to a block by a per-epoch pseudorandom permutation, so blocks are
   sampled without replacement within an epoch. Blocks are then joined on that index.

Planning shuffles only ids and sizes, and the plan depends only on the rows and the seed. The
sources table, with one row per source, is the only data processed entirely by a single task.

Null is treated as a separate source and sorts last. Null and empty texts have no words and are
never sampled, nor are sources without a positive weight. Duplicate rows count as separate
documents. Long texts span multiple blocks. Other columns are ignored, and empty input produces an
empty mix.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from logweir.llm.corpus import row_key, stored, materialize_lookup
from logweir.llm.expressions import SPACE, WORD, let, matches, word_count
from logweir.operators.ordered import total, with_preceding
from logweir.operators.skew import salted_join

# Each source is split into 2 ** _PIECE_BITS buckets that are packed in parallel.
_PIECE_BITS = 12

# Number of equal-width bins in the range join that maps each sampled ``ticket`` to its source.
_SAMPLING_CELLS = 2**14

_SPARE_SHUFFLES = 8


class MixSettings(NamedTuple):
    """Mixing configuration. ``volume`` is the output size as a multiple of the corpus size."""

    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Apply a keyed permutation of 0 to ``size - 1`` to ``index``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012).
    """

    def apply_round(position: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), size) - position, size)
        should_swap = xxhash64(key, round_index, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), 2 * length(F.bin(size)) + _SPARE_SHUFFLES)
    return aggregate(rounds, index, apply_round)


class Mix:
    """A mixing plan, with views by source, block and document.

    ``weight`` is an expression over ``source``, ``source_size`` (word count) and ``source_number``
    (zero-based, in code point order), such as ``F.sqrt("source_size")``.
    """

    def __init__(
        self, docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
    ):
        self._settings = settings
        self._docs = docs
        # Wrap the source in a struct to make it a null-safe join key.
        self._identity = [
            struct(docs["source"]).alias("stream"),
            row_key(docs).alias("row_key"),
        ]
        row_id = monotonically_increasing_id().alias("row_id")
        self._rows = stored(
            docs.select(*self._identity, word_count("text").alias("size"), row_id)
        )
        self._sources = stored(self._quotas(self._targets(weight)))

    def targets(self) -> DataFrame:
        """Return ``source_size``, ``weight`` and ``target`` per ``source``. Sizes are in words."""
        return self._sources.select("source", "source_size", "weight", "target")

    def blocks(self) -> DataFrame:
        """Return the document spans in each shard, by block (``source`` and ``draw``).

        A span covers ``n_words`` of ``doc_id`` from ``first_word``, at ``offset`` in the block.
        """
        block_cols = ["shard", "stream.source", "draw", "epoch"]
        return self._spans().select(
            *block_cols, "offset", "row_key.doc_id", "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per row."""
        sampled_words = (
            self._spans().groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        )
        rows = self._rows.join(sampled_words, "row_id", "left").fillna({"taken": 0})
        targets = self._sources.select("stream", "source_size", "target")
        joined = salted_join(rows, targets, ["stream"], ["row_id"], sizes=self._sources)
        return joined.select("row_key.doc_id", "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the input columns, one row per sampled document and epoch.

        Partially sampled texts keep only the sampled words; ``n_chars`` is updated if present.
        """
        spans = sort_array(collect_list(struct("first_word", "n_words")))
        selections = (
            self._spans()
            .groupBy("stream", "row_key", "row_id", "size", "epoch")
            .agg(when(F.sum("n_words") < col("size"), spans).alias("parts"))
        )
        rows = self._docs.select(*self._identity, struct("*").alias("doc"))
        joined = rows.dropDuplicates(["stream", "row_key"]).join(
            selections, ["stream", "row_key"]
        )
        text = when(isnull("parts"), col("doc.text")).otherwise(
            _extract_word_spans("doc.text", "parts")
        )
        mixed = joined.select(col("doc").withField("text", text).alias("doc")).select(
            "doc.*"
        )
        if "n_chars" not in mixed.columns:
            return mixed
        return mixed.withColumn(
            "n_chars", length("text").cast(mixed.schema["n_chars"].dataType)
        )

    def _targets(self, weight: Column) -> DataFrame:
        """Compute per-source targets by water-filling. ``level`` is words per unit of weight."""
        sizes = self._rows.groupBy("stream").agg(
            F.sum("size").alias("source_size"), count("*").alias("count")
        )
        source_number = (
            row_number().over(Window.orderBy(asc_nulls_last("stream.source"))) - 1
        )
        sources = sizes.select(
            "*", "stream.source", source_number.alias("source_number")
        )
        sources = sources.withColumn(
            "weight", greatest(weight.cast("double"), lit(0.0))
        )

        capacity = when(
            col("weight") > 0, self._settings.max_epochs * col("source_size")
        )
        saturation_order = struct(try_divide(capacity, "weight"), "source_number")
        saturated_words = (
            F.sum(capacity).over(Window.orderBy(saturation_order)) - capacity
        )
        remaining_weight = F.sum("weight").over(Window.orderBy(saturation_order.desc()))
        word_budget = self._settings.volume * F.sum("source_size").over(
            Window.partitionBy()
        )
        level = try_divide(word_budget - zeroifnull(saturated_words), remaining_weight)
        levels = sources.withColumn("level", level)
        allocation = col("weight") * F.max("level").over(Window.partitionBy())
        return levels.withColumn(
            "target", least(zeroifnull(capacity).cast("double"), allocation)
        )

    def _quotas(self, sources: DataFrame) -> DataFrame:
        """Add each source's required ``draws`` and sampling range start (``first_ticket``)."""
        block_words = self._settings.block_words
        targets = sources.selectExpr(
            "*",
            "CAST(round(target) AS BIGINT) AS words",
            f"(source_size + {block_words - 1}) div {block_words} AS epoch_blocks",
        )
        last_epoch_draws = (
            f"(words % source_size + {block_words - 1}) div {block_words}"
        )
        draws = f"words div source_size * epoch_blocks + {last_epoch_draws}"
        quotas = targets.withColumn("draws", expr(f"if(words = 0, 0, {draws})"))
        cumulative_draws = F.sum("draws").over(Window.orderBy("source_number"))
        return quotas.withColumn("first_ticket", cumulative_draws - col("draws"))

    def _draws(self) -> DataFrame:
        """Assign each ``draw`` of a ``stream`` to a ``shard``. Draws count from 0 per source."""
        sources = self._sources.where("draws > 0")
        num_slots, num_sources = sources.selectExpr(
            "nvl(sum(draws), 0)", "count(*)"
        ).first()
        shard_blocks = self._settings.shard_blocks
        num_regular_shards = math.ceil(num_slots / shard_blocks)
        # The expected deficit is less than half of this square root.
        num_extra_shards = 1 + math.isqrt(num_slots * num_sources) // (2 * shard_blocks)

        sample_index = pmod(
            xxhash64("id", lit(self._settings.seed)), lit(max(num_slots, 1))
        )
        samples = sources.sparkSession.range(num_slots).select(
            expr(f"id div {shard_blocks} AS shard"), sample_index.alias("ticket")
        )
        first = "first_ticket"
        last = "first_ticket + draws - 1"
        quota_cols = ["stream", "source_size", "words", "epoch_blocks", "draws"]
        bin_size = 1 + num_slots // _SAMPLING_CELLS
        bins_expr = f"explode(sequence({first} div {bin_size}, ({last}) div {bin_size})) AS cell"
        source_bins = materialize_lookup(
            sources.selectExpr(*quota_cols, first, bins_expr)
        )
        candidates = samples.withColumn("cell", expr(f"ticket div {bin_size}")).join(
            source_bins, "cell"
        )
        shard_counts = (
            candidates.where(f"ticket BETWEEN {first} AND {last}")
            .groupBy(*quota_cols, "shard")
            .count()
        )
        top_up = sources.select(
            *quota_cols, lit(num_regular_shards).cast("bigint"), "draws"
        )

        running_counts = with_preceding(
            shard_counts.union(top_up), ["stream"], "shard", done=total(col("count"))
        )
        draws = running_counts.where("done < draws").selectExpr(
            *quota_cols,
            "shard",
            "explode(sequence(done, least(done + count, draws) - 1)) AS draw",
        )
        shard = expr(
            f"shard + if(shard < {num_regular_shards}, 0, draw % {num_extra_shards})"
        )
        return draws.withColumn("shard", shard)

    def _drawn_blocks(self) -> DataFrame:
        """Add each draw's ``epoch``, ``block`` and the words left in its target (``room``).

        A source's trailing partial block stays last in every epoch.
        """
        block_words = self._settings.block_words
        draws = self._draws().selectExpr(
            "*", "draw div epoch_blocks AS epoch", "draw % epoch_blocks AS turn"
        )
        position = col("turn")
        full_blocks = expr(f"source_size div {block_words}")
        key = xxhash64("stream", "epoch", lit(self._settings.seed))
        shuffled = let(key, lambda key: permuted(position, full_blocks, key))
        block = (
            when(position < full_blocks, shuffled).otherwise(position).alias("block")
        )
        remaining_words = expr(
            f"words - epoch * source_size - turn * {block_words} AS room"
        )
        return draws.select("shard", "stream", "draw", "epoch", block, remaining_words)

    def _packed(self) -> DataFrame:
        """Pack each source's documents into blocks, returning one row per document and block."""
        block_words = self._settings.block_words
        sort_key = xxhash64("row_key", lit(self._settings.seed))
        rows = self._rows.where("size > 0").withColumn(
            "place", struct(sort_key, "row_key", "row_id")
        )
        bucket = shiftright(sort_key, 64 - _PIECE_BITS)
        with_offsets = with_preceding(
            rows, ["stream"], "place", bucket, start=total(col("size"))
        )
        blocks = expr(
            f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
        )
        return with_offsets.withColumn("block", explode(blocks)).selectExpr(
            *("stream", "block", "row_key", "row_id", "size"),
            f"greatest(start - block * {block_words}, 0) AS offset",
            f"greatest(block * {block_words} - start, 0) AS first_word",
        )

    def _spans(self) -> DataFrame:
        joined = self._drawn_blocks().join(self._packed(), ["stream", "block"])
        n_words = f"least(size - first_word, least(room, {self._settings.block_words}) - offset)"
        return joined.withColumn("n_words", expr(n_words)).where("n_words > 0")


def _extract_word_spans(text_col: str, spans_col: str) -> Column:
    """Concatenate the given word spans, preserving each word's trailing whitespace."""

    def concat_spans(words: Column) -> Column:
        def slice_span(span: Column) -> Column:
            return F.slice(
                words, span["first_word"].cast("int") + 1, span["n_words"].cast("int")
            )

        return array_join(flatten(transform(spans_col, slice_span)), "")

    return let(matches(text_col, f"{WORD}{SPACE}*"), concat_spans)
