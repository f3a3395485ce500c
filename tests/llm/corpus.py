"""Synthetic text data and helpers for the tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricestrata.sources.scratch import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row found node root first count score statistics line lines leaf text_key layout page content "
    "size serial rank key token _salt"
).split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sa ti vo zé bü".split()

    def generate_word() -> str:
        stem = "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4, 5])))
        return stem + rng.choice(["", "", "", "", "", "", "", ",", "."])

    return (
        " ".join(generate_word() for _ in range(num_words)).capitalize().rstrip(",.")
        + "."
    )


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "One"),
    (904, "ÄÖ İ ΟΔΟΣ é 工\N{NO-BREAK SPACE}😀 \x00\x01\x1c a_b"),
    (905, generate_text(905, 150_000)),
    (906, generate_text(906)),
    (906, generate_text(906)),
    (None, generate_text(907)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, with conflicting extra columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
