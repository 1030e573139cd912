"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage except the last preserves the columns of the `documents` table. Usage:

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.llm.expressions import pack_row, unpack_row
from oddwood.llm.jaccard import Similarity, drop_near_duplicates
from oddwood.llm.language_id import identify_languages, train_language_model
from oddwood.llm.mixing import MixtureGoal, mix_sources
from oddwood.llm.pii import redact_personal_data, train_span_classifier
from oddwood.llm.queries import pack_with_checksums, word_encoder
from oddwood.plans.scratch import Workspace
from oddwood.session import build_session
from oddwood.sources.tables import read_table

NEAR_DUPLICATES = Similarity(width=5, threshold=0.8)

# A second epoch would reintroduce duplicates, so sources are balanced by downsampling only.
# Drop at most 10% of the tokens, and no more than balancing requires.
MIXTURE = MixtureGoal(budget=0.9, entropy=1.0, max_epochs=1.0, budget_is_floor=True)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and filter out the rows it rejects.

    Rows whose text is null or contains no letters are dropped. A null `lang` only excludes a row
    from training.
    """
    packed_df = pack_row(docs, text=F.col("text"))
    classified_df = identify_languages(packed_df, train_language_model(docs))
    return unpack_row(classified_df.filter(~F.col("rejected")), {})


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID in each group.

    Rows with no words are always kept.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, preserving all rows and nulls."""
    redacted_df = redact_personal_data(docs, train_span_classifier(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the larger sources without replacement, treating null as a separate source."""
    packed_df = pack_row(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    return unpack_row(
        mix_sources(packed_df, word_encoder(spark).count("text"), MIXTURE), {}
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into training sequence segments. Null text yields only the EOS token."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", redact),
    ("mixing", even_out_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, final_stage_fn) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = Workspace(spark)
    for _, stage_fn in cleaning_stages:
        current_workspace = Workspace(spark)
        docs = current_workspace.stage(stage_fn(spark, docs, sf_dir))
        previous_workspace.remove()
        previous_workspace = current_workspace
    return final_stage_fn(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
