"""Helpers for building test documents. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "block",
        "bucket",
        "count",
        "digest",
        "draw",
        "end",
        "file",
        "group",
        "kept",
        "offset",
    ),
    *(
        "place",
        "position",
        "rejected",
        "row",
        "score",
        "source",
        "start",
        "term",
        "unwanted_id",
    ),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def make_documents_df(spark: SparkSession, texts: dict) -> DataFrame:
    """Build a documents DataFrame with extra rows and columns that must not affect results.

    Adds a duplicate row, a duplicate id with a null text, and a duplicate text with a null id.
    """
    rows = list(texts.items())
    if rows:
        rows += [rows[0], (rows[-1][0], None), (None, rows[0][1])]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )


def index_by_id(df: DataFrame) -> dict:
    """Map each row's first column, which must be unique, to a tuple of its remaining columns."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def make_random_text(rng: random.Random, num_words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = make_random_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def make_edge_case_corpus(seed: int = 0) -> dict:
    """Build a corpus of exact and near duplicates, boilerplate, and periodic, blank and long texts.

    The ids include the minimum and maximum bigint values.
    """
    rng = random.Random(seed)
    base = make_random_text(rng, 150)
    boilerplate = make_random_text(rng, 60)
    long_text = make_random_text(rng, 6000)
    texts = [None, "", " \t\n", "one", "ONE", "É é\u00a0x \x1c y"]
    texts += ["a " * 300, "ab" * 200, "é" * 150]
    texts += [
        base,
        base,
        base.upper(),
        base.replace(" ", "\n"),
        f"{base} {base}",
        "\0" * 130,
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 40)]
    texts += [apply_random_edits(rng, base, rng.randrange(1, 14)) for _ in range(40)]
    texts += [
        f"{make_random_text(rng, rng.randrange(30))} {boilerplate} {make_random_text(rng, 9)}"
        for _ in range(40)
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    rng.shuffle(ids)
    return dict(zip(ids, texts, strict=True))
