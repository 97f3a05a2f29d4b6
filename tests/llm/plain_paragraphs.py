"""Pure-Python reference implementation of paragraph splitting."""

from logweir.llm.fingerprints import LONG_PARAGRAPH_CHARS

WHITESPACE = " \t\r\v\f"


def paragraph_set(text: str | None) -> frozenset:
    paragraphs = set()
    for line in (text or "").split("\n"):
        while line := line.strip(WHITESPACE):
            search_range = range(
                LONG_PARAGRAPH_CHARS, min(len(line), 2 * LONG_PARAGRAPH_CHARS + 1)
            )
            end = next(
                (i + 1 for i in search_range if line[i] in ".!?。"),
                2 * LONG_PARAGRAPH_CHARS,
            )
            paragraphs.add(line[:end].strip(WHITESPACE))
            line = line[end:]
    return frozenset(paragraphs)
