"""Synthetic documents for the tests."""

import random

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for intermediate columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "record findings bitmap key place salt added row kept id text_hash rank digest spread_by"
    " `odd.name`"
).split()


def generate_prose(seed, n_words, vocab_size=400):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ta lo mi ren ush ke va don".split()
    words = []
    for _ in range(n_words):
        word = "".join(
            syllables[int(d)] for d in f"{int(vocab_size ** rng.random()):o}"
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(("", ",", "."), (16, 1, 2))[0])
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n\x0b\x0c"),
    (None, generate_prose(1, 30)),
    (None, None),
    (4, generate_prose(2, 30)),
    (4, generate_prose(2, 30)),
    (4, generate_prose(3, 30)),
    (-(2**63), "Émile É 東京 🙂🙂 a\x00b \N{NO-BREAK SPACE}x\x85y\x1cz"),
    (2**62, "word"),
    (5, generate_prose(4, 40_000)),
    (6, "x" * 30_000),
]


def documents(spark, rows, n_partitions=3):
    """Build a repartitioned ``(doc_id, text)`` DataFrame with ``CONFLICTING_COLUMNS`` added."""
    extra_columns = (f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        table(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(n_partitions)
        .selectExpr("*", *extra_columns)
    )


def preserves_extra_columns(rows):
    """Return whether the columns added by :func:`documents` are unchanged in every row."""
    return all(
        row[name.strip("`")] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )
