"""Find related documents across a corpus using an inverted index of their rarest words."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddwood.llm.batches import lengths_to_offsets, offsets_to_segment_ids, ranges
from oddwood.llm.bm25 import NUM_TERMS
from oddwood.plans.bounded import HotKeys
from oddwood.plans.scratch import Workspace

# A document gets one index entry per this many distinct words.
_WORDS_PER_ENTRY = 16


def select_rarest_words(
    words: np.ndarray, offsets: np.ndarray, doc_freqs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's rarest words with document frequency above 1, and their offsets."""
    words = words.copy()
    doc_indices = offsets_to_segment_ids(offsets)
    for doc_words in np.split(words, offsets[1:-1]):
        doc_words.sort()
    freqs = doc_freqs[words.view(np.int64) & (NUM_TERMS - 1)]
    eligible = freqs > 1
    eligible[1:] &= (words[1:] != words[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    words = words[eligible]
    doc_indices = doc_indices[eligible]
    freqs = freqs[eligible]

    sizes = np.bincount(doc_indices, minlength=len(offsets) - 1)
    limits = -(-sizes // _WORDS_PER_ENTRY)
    order = np.argsort((doc_indices << 40) | freqs, kind="stable")
    return words[
        order[ranges(lengths_to_offsets(sizes)[:-1], limits)]
    ], lengths_to_offsets(limits)


def group_related_documents(
    docs: DataFrame, num_docs: int, workspace: Workspace
) -> DataFrame:
    """Return `(doc, group)` for each of the distinct `docs (doc, words)` that has a shared word.

    Each document joins the group of its best match. A group's id is the id of one of its members.
    """
    links = workspace.stage(_find_best_matches(docs, num_docs, workspace))
    doc = F.col("doc")
    parent = F.col("group")
    grandparent = F.col("onward")
    # Pointer jumping: scores only improve along a chain, so it ends in a mutual best match.
    new_parent = F.when(grandparent == doc, F.least(doc, parent)).otherwise(grandparent)
    num_changed = None
    while num_changed != 0:
        hot_keys = HotKeys(links, ["group"], workspace, num_docs)
        two_hop_links = hot_keys.join(links, links.toDF("group", "onward"))
        links, num_changed = workspace.stage_and_sum(
            two_hop_links.select(
                doc, new_parent.alias("group"), (new_parent != parent).alias("moved")
            ),
            F.col("moved").cast("int"),
        )
        links = links.drop("moved")
    return links


def _find_best_matches(
    docs: DataFrame, num_docs: int, workspace: Workspace
) -> DataFrame:
    """Return `(doc, group)`, where `group` is the best match by total IDF of shared words.

    Documents in a posting list are paired only with its smallest id, so the cost is linear in the
    number of postings.
    """
    postings = docs.select("doc", F.explode("words").alias("word"))
    word_stats = workspace.stage(
        postings.groupBy("word")
        .agg(F.min("doc").alias("first"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    max_doc_freq = word_stats.agg(F.max("holders")).first()[0] or 0
    # Scale to integers so that sums do not depend on aggregation order.
    idf = F.ceil(1000 * F.log1p(num_docs / F.col("holders")))
    pairs = (
        HotKeys(postings, ["word"], workspace, max_doc_freq)
        .join(postings, word_stats)
        .filter(F.col("doc") != F.col("first"))
        .groupBy("doc", "first")
        .agg(F.sum(idf).alias("score"))
    )
    both_directions = F.explode(F.create_map("doc", "first", "first", "doc")).alias(
        "doc", "other"
    )
    return (
        pairs.select("score", both_directions)
        .groupBy("doc")
        .agg(F.max(F.struct("score", "other"))["other"].alias("group"))
    )
