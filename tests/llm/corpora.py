"""Small synthetic corpora for the tests."""

import random

DOC_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key set_id size shard draw count leads guess lettered bytes block cost tokens "
    "source_key doc_key spans start kind votes ids vector width band host path rules segment a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "It's 10,000.50 km,  e.g. far.\n\n\nÉté   x \r\ny  z  　\n\u0085 end ",
    "a<|endoftext|>b <|startoftext|> <|endoftext",
    "é ́x. ΟΔΟΣ. İstanbul, 日本語の文章。 😀😀 \x00\x1f nul",
    "x" * 5000,
    "﻿marked start",
]


def words(
    count, seed, syllables=("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "we")
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(count, seed, **options):
    return " ".join(words(count, seed, **options))


def documents(spark, rows):
    """Create a documents DataFrame from `(doc_id, text)` rows, with optional lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in padded_rows], DOC_SCHEMA
    )


def with_conflicting_columns(df):
    extra_cols = [
        f"'clash' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols)
