"""Synthetic test documents. All words, toxic terms and identifiers are fictitious."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import frame

SYLLABLES = "ba ke li mo nu ra se ti vo zu é ñ".split()

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "size count row_key kept lane place shard chunk digest node label score start".split()


def generate_text(rng: Random, num_words: int) -> str:
    """Generate text of synthetic words with random sentence and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1).strip()
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows with nulls, duplicates, blanks and very long texts."""
    rng = Random(99)
    duplicate_text = generate_text(rng, 120)
    null_id_text = generate_text(rng, 90)
    return [
        (9001, None, "web"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "web"),
        (9004, None, None),
        *[(9005, duplicate_text, "books")] * 3,
        (9005, generate_text(rng, 80), "books"),
        (None, null_id_text, "web"),
        (9006, null_id_text, None),
        (None, generate_text(rng, 70), "web"),
        (None, None, None),
        (-7, "one", "Web"),
        (2**62 + 1, "\x00 😀    ß İ", "😀"),
        (9007, generate_text(rng, 40_000), "books"),
        (9008, "x" * 70_000, "web"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions. Rows may omit ``source``."""
    df = frame(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0
