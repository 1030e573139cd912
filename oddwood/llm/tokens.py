"""Tokenise with a `tokenizers` vocabulary file, several times faster than encoding text by text.

Most words in a corpus are repeats, so texts are split into fragments at known token boundaries.
Each worker caches the encoded fragments and only passes cache misses to the tokenizer.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oddwood.llm.batches import (
    rebatch_by_cost,
    from_binary,
    limit_arrow_batch_bytes,
    release_memory,
    to_binary,
)
from oddwood.llm.fragment_cache import ID_TYPE, FragmentCache

ENCODE_BYTES = 2**20
"""Recommended number of text bytes to encode per call."""

_FRAGMENTS_PER_CALL = 64

# Delimits fragments that are encoded in a single call. It rarely occurs in real text.
_FRAGMENT_SEPARATOR = " \x01"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WHITESPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_PROBE_TEXT = (
    "It's 10,000.50 km,  e.g. far.\n\nÉté   x \ny\r\n\tthe end...\nA.B, (c). 語 "
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes text as token ids followed by `end_id`, without adding other special tokens.

    Null text is treated as empty. The vocabulary is read on the driver and broadcast.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        limit_arrow_batch_bytes(spark)
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offset into it."""
        # Workers reuse broadcast values across tasks, so the fragment cache stored here persists.
        state = self._shared.value
        if "fragments" not in state:
            state["fragments"] = _FragmentEncoder(state["definition"])
        ids, offsets = state["fragments"].encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def count(self, text: Column | str) -> Column:
        """Return the token count of each text, including the end token."""

        @F.arrow_udf("long")
        def count_ids(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
            for batch in rebatch_by_cost(batches, ENCODE_BYTES):
                yield pa.array(np.diff(self.encode(batch["text"])[1]))

        return count_ids(text)


class _FragmentEncoder:
    """A tokenizer with a bounded cache of encoded fragments."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        release_memory()
        self._cache = FragmentCache()
        self._divider = self._ids(_FRAGMENT_SEPARATOR)

        # Fall back to encoding whole texts if tokens can span fragment boundaries.
        self._may_cut = len(self._divider) > 0
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tobytes()
            != self._ids(_PROBE_TEXT).tobytes()
        ):
            self._may_cut = False
            self._cache = FragmentCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, offsets = from_binary(texts)
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        if self._may_cut:
            is_boundary[2:-1] = _find_token_boundaries(text_bytes)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = to_binary(text_bytes, boundaries).dictionary_encode()
        is_hit, cached_ids = self._cache.recall(fragments.dictionary)
        misses = fragments.dictionary.filter(~is_hit)
        new_ids = pa.array(
            self._encode_new(misses.to_numpy(zero_copy_only=False)), pa.binary()
        )
        self._cache.remember(misses, new_ids)

        indices = (
            np.where(is_hit, is_hit.cumsum(), len(cached_ids) + (~is_hit).cumsum()) - 1
        )
        encoded = (
            pa.concat_arrays([cached_ids, new_ids])
            .take(indices)
            .take(fragments.indices)
        )
        ids, fragment_offsets = from_binary(encoded, ID_TYPE)
        return ids, fragment_offsets[np.searchsorted(boundaries, offsets)]

    def _encode_new(self, fragments: np.ndarray) -> list[bytes]:
        encoded = []
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[start : start + _FRAGMENTS_PER_CALL]
            texts = [fragment.decode(errors="replace") for fragment in batch]
            words = [
                text for text in texts if text[0] in " \n" and not text[-1].isspace()
            ]
            ids_by_word = self._encode_together(words) if self._may_cut else {}
            encoded += [
                ids_by_word.get(text) or self._ids(text).tobytes() for text in texts
            ]
        return encoded

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """Encode `words` in one call, joined by the separator. Return `{}` if any contains it."""
        ids = self._ids(_FRAGMENT_SEPARATOR.join([*words, ""]))
        starts = [
            0,
            *((np.flatnonzero(ids == self._divider[-1]) + 1) * ids.itemsize).tolist(),
        ]
        if len(starts) != len(words) + 1:
            return {}
        id_bytes = ids.tobytes()
        sep_size = self._divider.nbytes
        return {
            word: id_bytes[start : end - sep_size]
            for word, start, end in zip(words, starts, starts[1:])
        }

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _find_token_boundaries(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask over `text_bytes[2:]` marking bytes that are guaranteed to start a token.

    These are a space or newline after a non-whitespace character, and a full stop or comma after
    a letter a-z.
    """
    before_previous = text_bytes[:-2]
    previous = text_bytes[1:-1]
    current = text_bytes[2:]
    after_multibyte = previous >= 0x80
    for whitespace_byte in _WHITESPACE_BYTES:
        after_multibyte &= before_previous != whitespace_byte
    after_non_whitespace = after_multibyte | ((previous > ord(" ")) & (previous < 0x7F))
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    return (is_whitespace & after_non_whitespace) | (is_punctuation & after_letter)
