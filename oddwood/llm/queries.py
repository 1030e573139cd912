"""Queries that run the corpus operators on a folder of tables. Each takes `(spark, folder)`.

The tables are `documents (doc_id, text, lang, source, n_chars)`, `embeddings (vec_id, embedding)`
and `pages (page_id, url, html)`. Vocabulary files are loaded from `TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddwood.llm.jaccard import Similarity, near_duplicate_components
from oddwood.llm.language_id import identify_languages, train_language_model
from oddwood.llm.mixing import MixtureGoal, mix_sources
from oddwood.llm.packing import pack_by_retrieval
from oddwood.llm.pii import find_personal_data, train_span_classifier
from oddwood.llm.pii_labelers import KINDS
from oddwood.llm.prefix_forest import nearest_neighbours
from oddwood.llm.token_files import read_token_files, write_token_files
from oddwood.llm.tokens import Encoder, vocabulary_path
from oddwood.llm.top_k import top_inner_products
from oddwood.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_table
from oddwood.plans.scratch import new_scratch_path
from oddwood.sources.tables import read_table

END_ID = 2
WINDOW = 4096
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def word_encoder(spark: SparkSession) -> Encoder:
    """Create the encoder used to count tokens for source mixing and sequence packing."""
    return Encoder(spark, vocabulary_path(WORD_VOCABULARY), END_ID)


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences and add a CRC-32 checksum of each piece's token IDs."""
    pieces = pack_by_retrieval(docs, word_encoder(docs.sparkSession), WINDOW)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack related documents into 4,096-token sequences and return each piece's position."""
    return pack_with_checksums(read_table(spark, folder, "documents")).drop("ids")


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for every 50th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


HIGHEST_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id != c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten approximate nearest neighbours for every 100th vector, using the LSH Forest."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component in the near-duplicate graph.

    Two documents are linked if the Jaccard similarity of their word trigrams is at least 0.9.
    """
    docs = read_table(spark, folder, "documents")
    return near_duplicate_components(docs, Similarity(width=3, threshold=0.9))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 2, least(len(words), 1))),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3]))) AS shingles
    FROM worded
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each one's location and checksum."""
    path = new_scratch_path(spark, "tokens")
    encoder = Encoder(spark, vocabulary_path(BYTE_VOCABULARY), END_ID)
    write_token_files(read_table(spark, folder, "documents"), encoder, path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of the `certain` spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind_name: str) -> Column:
        return F.size(
            F.filter(certain_spans, lambda span: span["kind"] == kind_name)
        ).cast("long")

    docs = read_table(spark, folder, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(docs, train_span_classifier(docs)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.certain
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a near-uniform mixture of sources.

    The token budget equals the corpus size, and each source is capped at four epochs.
    """
    docs = read_table(spark, folder, "documents")
    goal = MixtureGoal(budget=1.0, entropy=0.999, max_epochs=4.0)
    mixture = mix_sources(docs, word_encoder(spark).count("text"), goal)
    return mixture.select("doc_id", "source", "n_tokens", "weight", "epoch", "position")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back to its host's links."""
    return classify_urls(
        read_table(spark, folder, "pages"), create_rules_table(spark, URL_RULES)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")
