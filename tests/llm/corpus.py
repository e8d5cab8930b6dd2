"""Small synthetic corpora for tests."""

from collections.abc import Callable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ka lo mi ne su ra té vo chi dü pa ber gon fel yx".split()
# Names that operators use for intermediate columns, plus names that require escaping.
CLASHING_NAMES = (
    "blob",
    "row",
    "ids",
    "tally",
    "learns",
    "keys",
    "best",
    "id",
    "label",
    "version",
    "rules",
    "_salt",
    "_digest",
    "_doc_id",
    "_VERSION",
    "first",
    "bucket",
    "notes",
    "a.b",
    "c`d",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic pseudorandom word sequence that differs by seed."""
    rng = Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, *positions: int, suffix: str = "zz") -> str:
    """Append ``suffix`` to the words at the given positions."""
    return " ".join(
        word + suffix * (i in positions) for i, word in enumerate(text.split())
    )


LONG_TEXT = generate_text(-1, 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "𝐀 İ ẞ \x00\x1c\x85\u2028 <|endoftext|>"),
    (5, LONG_TEXT),
    (6, "x" * 20_000),
    (7, generate_text(7, 80)),
    (7, generate_text(7, 80)),
    (7, generate_text(8, 80)),
    (None, generate_text(9, 80)),
    (-(2**63), "one"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose values equal their names, plus a map column."""
    literal_columns = [
        lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names)
    ]
    return df.select("*", *literal_columns, create_map(lit(1), lit(2)).alias("pairs"))


def assert_columns_preserved(result: DataFrame) -> list[dict]:
    """Assert that the clashing columns are unchanged, and return the rows."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.toArrow().to_pylist()
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)
    return rows


def brute_force_components(
    items: dict, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each key to the minimum key in its connected component by comparing all pairs."""
    labels = {key: key for key in items}
    for left, right in combinations(items, 2):
        if labels[left] != labels[right] and has_edge(items[left], items[right]):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                key: min_label if label == max_label else label
                for key, label in labels.items()
            }
    return labels
