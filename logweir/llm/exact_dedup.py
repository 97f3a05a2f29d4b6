"""Exact deduplication using content-defined chunking.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space.
Each text is split into chunks, and each distinct chunk gets an id verified against its content. A
document's recipe is its ordered list of chunk ids, so equal recipes guarantee equal texts. Whole
documents are never shuffled for comparison: chunks are shuffled once, after map-side deduplication.

Null texts are treated as empty, and all empty texts are equal. Null ids sort last. Duplicate rows
are each counted and reported, and at most one of them is kept. Texts have no length limit. Other
columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from logweir.llm.corpus import (
    first_row_key,
    select_kept_rows,
    expand_decisions,
    row_key,
    stored,
    materialize_lookup,
)
from logweir.llm.expressions import SPACE, matches, null_to_empty
from logweir.operators.skew import salted_join

SENTENCES_PER_CHUNK = 16
MAX_CHUNK_CHARS = 8192

_SENTENCE_PATTERN = r"[^.!?。]{1,512}+[.!?。]?|[.!?。]"
_IRREGULAR_SPACE_PATTERN = rf"{SPACE}(?:{SPACE}+|(?<!\x20))"

Digest = Callable[[Column], Column]


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space."""
    return regexp_replace(null_to_empty(text), _IRREGULAR_SPACE_PATTERN, " ")


def split_into_chunks(normalized_text: Column | str) -> Column:
    """Split text at boundaries chosen by sentence hash, so edits only affect nearby chunks."""

    def mark_boundary(sentence: Column) -> Column:
        is_boundary = F.hash(sentence) % SENTENCES_PER_CHUNK == 0
        return when(is_boundary, concat(sentence, lit("\n"))).otherwise(sentence)

    lines = array_join(
        transform(matches(normalized_text, _SENTENCE_PATTERN), mark_boundary), ""
    )
    return matches(lines, rf"[^\n]{{1,{MAX_CHUNK_CHARS}}}+")


def build_chunk_store(docs: DataFrame, hash_fn: Digest = xxhash64) -> DataFrame:
    """Return each distinct ``chunk`` with its id columns, ``digest`` and ``variant``.

    Hash collisions are resolved by comparing full chunks and numbering distinct variants from 0.
    """
    chunks = docs.select(
        explode(split_into_chunks(normalize_whitespace("text"))).alias("chunk")
    )
    variants = chunks.groupBy(hash_fn(col("chunk")).alias("digest")).agg(
        sort_array(collect_set("chunk")).alias("variants")
    )
    return variants.select("digest", posexplode("variants").alias("variant", "chunk"))


def build_chunk_recipes(docs: DataFrame, hash_fn: Digest = xxhash64) -> DataFrame:
    """Return ``copies``, ``text_sha256`` and the ``recipe`` of chunk ids for each ``row_key``."""
    collisions = materialize_lookup(
        build_chunk_store(docs, hash_fn).where("variant > 0")
    )
    texts = docs.select(
        row_key(docs).alias("row_key"), normalize_whitespace("text").alias("text")
    )
    chunks = texts.withColumn("text_sha256", sha2("text", 256)).select(
        "row_key",
        "text_sha256",
        posexplode_outer(split_into_chunks("text")).alias("place", "chunk"),
    )
    chunks = chunks.withColumn("digest", hash_fn(col("chunk")))
    chunks_with_ids = chunks.join(collisions, ["digest", "chunk"], "left").fillna(
        {"variant": 0}
    )
    chunk_id = struct("digest", "variant").alias("id")
    recipe_entry = when(isnotnull("place"), struct("place", chunk_id))
    return chunks_with_ids.groupBy("row_key", "text_sha256").agg(
        count_if(zeroifnull("place") == 0).alias("copies"),
        sort_array(collect_set(recipe_entry))["id"].alias("recipe"),
    )


def _build_dedup_decisions(docs: DataFrame, hash_fn: Digest) -> DataFrame:
    recipes = stored(build_chunk_recipes(docs, hash_fn))
    groups = recipes.groupBy("recipe").agg(
        first_row_key("row_key").alias("keeper"), F.sum("copies").alias("group_size")
    )
    joined = salted_join(recipes, groups, ["recipe"], spread_by=["row_key"])
    return joined.withColumn("kept", col("row_key") == col("keeper"))


def find_exact_duplicates(docs: DataFrame, hash_fn: Digest = xxhash64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The smallest id in each duplicate group is kept. The SHA-256 is computed on the normalized text.
    """
    return expand_decisions(_build_dedup_decisions(docs, hash_fn)).selectExpr(
        "doc_id", "keeper.doc_id AS keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return select_kept_rows(docs, _build_dedup_decisions(docs, xxhash64))
