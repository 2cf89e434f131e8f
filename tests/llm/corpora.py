"""Small corpora. All their words and texts are made up for the tests."""

import random
import string

from foreglass.sources.files import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "digest",
    "salt",
    "label",
    "score",
    "bucket",
    "id",
    "bits",
    "node",
    "row",
    "words",
    "key",
    "ids",
    "a.b",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éñ", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"new{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


EDGE_CASE_ROWS = [
    (1, random_text(1, 80)),
    (1, random_text(1, 80)),
    (2, None),
    (3, ""),
    (4, " \n\t"),
    (5, random_text(5, 60)),
    (5, random_text(6, 60)),
    (None, random_text(7, 70)),
    (None, None),
    (-(2**63), "one"),
    (8, random_text(8, 170_000)),
    (9, "x" * 30_000),
    (10, "語\N{GRINNING FACE}\x00 ß\r\n" * 40),
    (2**62, random_text(1, 80)),
]


def documents(spark, rows):
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3, "text", "doc_id"
    )
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def labels(spark, rows, label_col: str):
    return create_small_dataframe(
        spark, rows, f"doc_id long, {label_col} int"
    ).selectExpr("*", "'extra' AS text", "7 AS label")


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted in the same order as ``tests.support.collect_tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_sorted_ids(rows) -> list[tuple]:
    return sort_rows(row[:1] for row in rows)


def make_embeddings_df(spark, rows, element_type: str = "double"):
    """Create a multi-partition (vec_id, embedding) DataFrame with extra columns to expose name collisions."""
    df = create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3, "vec_id")
    extra_cols = (
        *CONFLICTING_COLUMN_NAMES,
        "cluster",
        "point",
        "draw",
        "ball",
        "cell",
        "vector",
        "count",
        "kept",
    )
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in extra_cols])
