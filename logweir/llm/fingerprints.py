"""Document fingerprints for paragraph-level diffs between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraph digests. Each digest is inserted into one cell in each of three rows. A cell holds
a count, the XOR of its digests and the XOR of their checksums. Subtracting one table from another
cancels shared paragraphs. Decoding (peeling) recovers digests from pure cells, which hold exactly
one, and removes them to expose more pure cells. If peeling stalls, it is retried with wider tables.

Paragraphs are trimmed, non-blank lines; order and duplicates are ignored. Long lines are split into
several paragraphs, so edits can be located even in text that has lost its line breaks. Null, empty
and blank texts have no paragraphs, share one fingerprint and have a similarity of 1 to each other.
Texts have no length limit. All operations are row-wise and need no shuffle, so other columns,
duplicate rows and empty DataFrames pass through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from logweir.llm.expressions import let, matches, null_to_empty, record

SKETCH_ROWS = 3

# Cells per IBLT row. Usually enough to decode up to 30 differing paragraphs.
SKETCH_WIDTH = 16

# Tables are sparse, so the last one can be wide enough for any text.
RETRY_WIDTHS = (128, 4096, 2**40)

# Past this length, a paragraph is split at the next sentence end or at twice this length.
LONG_PARAGRAPH_CHARS = 256

_SENTENCE_ENDS = ".!?。"
_PARAGRAPH_PATTERN = (
    rf"\S[^\n]{{0,{LONG_PARAGRAPH_CHARS - 1}}}+"
    rf"[^\n{_SENTENCE_ENDS}]{{0,{LONG_PARAGRAPH_CHARS}}}+[{_SENTENCE_ENDS}]?"
)

_PEELING_PASSES = 24
_BLANKS = " \t\r\x0b\x0c"
_FIELDS = ("cell", "count", "digest", "checksum")


def split_paragraphs(text: Column | str) -> Column:
    """Split text into trimmed paragraphs, preserving order."""
    paragraphs = matches(null_to_empty(text), _PARAGRAPH_PATTERN)
    return transform(paragraphs, lambda p: btrim(p, lit(_BLANKS)))


def filter_paragraphs_by_digest(text: Column | str, digests: Column | str) -> Column:
    """Return the paragraphs whose digest is in ``digests``, such as a diff's ``added`` list."""
    return F.filter(
        split_paragraphs(text), lambda p: array_contains(digests, xxhash64(p))
    )


def sketch(text: Column | str) -> Column:
    """Build a text's sketch: a struct of IBLT ``cells`` and paragraph ``digests`` for retries."""
    return let(
        array_distinct(transform(split_paragraphs(text), lambda p: xxhash64(p))),
        lambda digests: record(
            digests=digests, cells=_sum_by_cell(_entries(digests, 1, SKETCH_WIDTH))
        ),
    )


def fingerprint(text_sketch: Column) -> Column:
    """Serialize the IBLT as a bounded-length hex string: ``[cell:count:digest:checksum,...]``."""

    def format_cell(cell: Column) -> Column:
        return concat_ws(":", *(F.hex(cell[field]) for field in _FIELDS))

    cells = array_join(transform(text_sketch["cells"], format_cell), ",")
    return concat(lit("["), cells, lit("]"))


def parse_fingerprint(serialized: Column | str) -> Column:
    """Parse a fingerprint into a sketch. It has no digests, so comparisons cannot be retried."""

    def parse_cell(text: Column) -> Column:
        values = (conv(split(text, ":")[i], 16, -10) for i in range(len(_FIELDS)))
        return record(
            **{field: value.cast("bigint") for field, value in zip(_FIELDS, values)}
        )

    cells = transform(matches(null_to_empty(serialized), "[0-9A-F:]+"), parse_cell)
    return record(digests=lit(None).cast("ARRAY<BIGINT>"), cells=cells)


def with_sketch_difference(
    df: DataFrame, old_col: str, new_col: str, output_col: str = "difference"
) -> DataFrame:
    """Compare two sketch columns and add the result as ``output_col``.

    The result is a struct of the ``removed`` and ``added`` digests, the ``likeness`` (Jaccard
    similarity of the paragraph sets) and the ``width`` of the last table tried. If that table also
    fails to decode, the lists are incomplete and ``likeness`` is null.
    """
    if output_col in (old_col, new_col):
        raise ValueError("the outcome needs a column of its own")
    before = col(old_col)
    after = col(new_col)
    state = col(output_col)

    def negate_count(cell: Column) -> Column:
        return record(**{f: -cell[f] if f == "count" else cell[f] for f in _FIELDS})

    # Use one projection per step: a single expression would nest too deeply for the analyzer.
    diff_entries = concat(before["cells"], transform(after["cells"], negate_count))
    df = df.withColumn(output_col, _init_peeling_state(diff_entries, SKETCH_WIDTH))
    df = df.withColumn(output_col, _peel_cells(state, SKETCH_WIDTH))
    has_digests = isnotnull(before["digests"]) & isnotnull(after["digests"])
    decode_failed = size(state["cells"]) > 0
    for width in RETRY_WIDTHS:
        entries = _entries(before["digests"], 1, width), _entries(
            after["digests"], -1, width
        )
        retry = when(
            decode_failed & has_digests, _init_peeling_state(concat(*entries), width)
        )
        df = df.withColumn(output_col, retry.otherwise(state))
        df = df.withColumn(output_col, _peel_cells(state, width))

    old_count = (
        aggregate(before["cells"]["count"], lit(0.0), lambda acc, x: acc + x)
        / SKETCH_ROWS
    )
    jaccard = try_divide(
        old_count - size(state["removed"]), old_count + size(state["added"])
    )
    similarity = when(~decode_failed, coalesce(jaccard, lit(1.0)))
    diff_fields = {field: state[field] for field in ("removed", "added", "width")}
    return df.withColumn(output_col, record(**diff_fields, likeness=similarity))


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _entries(digests: Column, count: int, width: int) -> Column:
    """Build IBLT entries that insert the digests (``count`` 1) or delete them (``count`` -1)."""

    def build_entry(digest: Column, row: int) -> Column:
        cell = row * width + pmod(xxhash64(digest, lit(row)), lit(width))
        delta = lit(count).cast("bigint")
        return record(cell=cell, count=delta, digest=digest, checksum=_checksum(digest))

    return flatten(
        transform(
            digests, lambda d: array(*(build_entry(d, r) for r in range(SKETCH_ROWS)))
        )
    )


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and drop cells that cancel out. Sorting keeps this near linear."""

    def aggregate_sorted(ordered: Column) -> Column:
        def merge_entry(acc: Column, i: Column) -> Column:
            xors = {f: acc[f].bitwiseXOR(ordered[i][f]) for f in ("digest", "checksum")}
            return record(
                cell=acc["cell"], count=acc["count"] + ordered[i]["count"], **xors
            )

        def mark_run_start(entry: Column, i: Column) -> Column:
            return when(~get(ordered, i - 1)["cell"].eqNullSafe(entry["cell"]), i)

        def sum_runs(starts: Column) -> Column:
            def sum_run(start: Column, run_index: Column) -> Column:
                end = coalesce(get(starts, run_index + 1), size(ordered))
                merged = aggregate(
                    sequence(start + 1, end - 1), ordered[start], merge_entry
                )
                return when(end > start + 1, merged).otherwise(ordered[start])

            return transform(starts, sum_run)

        return let(F.filter(transform(ordered, mark_run_start), isnotnull), sum_runs)

    def is_nonzero(cell: Column) -> Column:
        return (cell["count"] != 0) | (cell["digest"] != 0) | (cell["checksum"] != 0)

    return F.filter(let(sort_array(entries), aggregate_sorted), is_nonzero)


def _init_peeling_state(entries: Column, width: int) -> Column:
    empty = array().cast("ARRAY<BIGINT>")
    width_lit = lit(width).cast("bigint")
    return record(
        cells=_sum_by_cell(entries),
        removed=empty,
        added=empty,
        stuck=False,
        width=width_lit,
    )


def _peel_cells(initial: Column, width: int) -> Column:
    """Peel pure cells into ``removed`` and ``added`` until none remain or the pass limit is hit."""

    def is_done(state: Column) -> Column:
        return state["stuck"] | (size(state["cells"]) == 0)

    def peel_once(state: Column, _: Column) -> Column:
        def find_pure_digests(count: int) -> Column:
            def is_pure(cell: Column) -> Column:
                return (cell["count"] == count) & (
                    cell["checksum"] == _checksum(cell["digest"])
                )

            return array_distinct(F.filter(state["cells"], is_pure)["digest"])

        def peel_digests(recovered: Column) -> Column:
            undo = _entries(recovered["removed"], -1, width), _entries(
                recovered["added"], 1, width
            )
            return record(
                cells=_sum_by_cell(concat(state["cells"], *undo)),
                removed=concat(state["removed"], recovered["removed"]),
                added=concat(state["added"], recovered["added"]),
                stuck=size(recovered["removed"]) + size(recovered["added"]) == 0,
                width=state["width"],
            )

        recovered = record(removed=find_pure_digests(1), added=find_pure_digests(-1))
        return when(is_done(state), state).otherwise(let(recovered, peel_digests))

    passes = sequence(lit(1), lit(_PEELING_PASSES))
    return when(is_done(initial), initial).otherwise(
        aggregate(passes, initial, peel_once)
    )
