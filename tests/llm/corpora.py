"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "row_key",
    "row",
    "digest",
    "ids",
    "score",
    "node",
    "lane",
    "kept",
    "n_tokens",
    "host",
    "a.b",
]

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an er ß é ñ".split()


def prose(seed: object, num_words: int) -> str:
    """Generate text from random pseudo-words, varied enough to avoid accidental duplicate 5-grams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: object, num_changes: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, " "),
    (None, prose("no id", 60)),
    (None, prose("no id either", 60)),
    (None, None),
    (9005, prose("repeated row", 60)),
    (9005, prose("repeated row", 60)),
    (9006, prose("one id", 60)),
    (9006, prose("two texts", 60)),
    (
        9007,
        "  two  spaces \r\n\x0b\x0c tab\t\xa0 no-break   ▁marker▁▁ \x00 \x1c \x85 end  ",
    ),
    (9008, "日本語のテキスト 😀😀 Привет, мир! it's <|endoftext|> <s> ﬁn 'll 12 345"),
    (9009, prose("very long", 120_000)),
    (9010, "z" * 50_000),
    (-9011, "la " * 500),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns to test that operators handle column name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return df.select("*", *[F.lit("extra").alias(name) for name in CLASHING_COLUMNS])


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison, converting lists to tuples."""
    rows = df.select(*columns or ["*"]).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
