"""Operators that turn a raw corpus into training data for language models.

Cleaning:
    `language_id`    trains a subword classifier, labels texts and rejects low-confidence ones.
    `jaccard`        finds all near duplicates by exact Jaccard similarity.
    `pii`            detects and redacts personal data.
    `url_filter`     classifies URLs using rules and the host link graph.
Vector search:
    `top_k`          runs exact maximum inner product search.
    `prefix_forest`  finds approximate nearest neighbours at a target recall.
Dataset assembly:
    `mixing`         fills a token budget from the sources using temperature sampling.
    `chat`           formats conversations that have text and attachments.
    `packing`        packs related documents into context windows.
    `token_files`    writes and reads flat binary files of token ids.

`queries` applies each operator to a directory of tables. Operators read the columns `doc_id` and
`text` unless documented otherwise. No other part of the library depends on this package.
"""
