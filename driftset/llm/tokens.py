"""Tokenize documents and split the token ids into pieces that fit a training window."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path
from string import ascii_lowercase

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from driftset.llm.steps import map_rows, text_bytes
from driftset.runtime import repartition_if_small

# Token ids are stored as unsigned little-endian 32-bit integers.
ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Maximum number of word cache entries; about 180 MB per Python worker.
_REMEMBERED_WORDS = 1_300_000
_MAX_CACHED_WORD_LENGTH = 32
# End of the Latin, Greek and Cyrillic blocks. No two of their letters compose under normalisation.
_ALPHABETS_END = 0x0530
_PROBE_TEXT = "It's 3:15 o'clock,  Mr. Müller!\n\n\tÉté; ΟΔΟΣ? дом... x_1 <a> well-known 東京 \r\n"


def default_tokenizer_path() -> Path:
    """Return the path of the word-level tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder of them"
        )
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class CachingEncoder(dict):
    """A tokenizer wrapper that caches token ids per word, since about 90% of words are repeats.

    Per-word caching is valid only if the tokenizer drops whitespace and splits punctuation from
    letters. Other tokenizers are detected with a probe text and fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        self._spelling = dict(self._spelled_letters())
        self._spells_ascii_as_is = all(
            self._spelling.get(ord(c)) == c for c in ascii_lowercase
        )
        letters = "".join(map(chr, self._spelling))
        self._plain_word = re.compile(
            f"([{letters}]+)([.,;:!?]*)" if letters else "(?!)"
        )
        self._by_word = self._encode_words(_PROBE_TEXT.encode()) == self._encode_whole(
            _PROBE_TEXT
        )

    def encode(self, text: bytes) -> bytes:
        if self._by_word:
            return self._encode_words(text)
        return self._encode_whole(text.decode(errors="replace"))

    def _encode_words(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _encode_whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _merged(self, normalized_word: str) -> bytes:
        return array(
            "I", [token.id for token in self._model.tokenize(normalized_word)]
        ).tobytes()

    def _spelled_letters(self) -> Iterator[tuple[int, str]]:
        """Yield each letter's normalised mid-word form, so words can go directly to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content.isalpha() for token in added_tokens
        ):
            return
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            word = (
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            parts = pre_tokenizer.pre_tokenize_str(word)
            if len(parts) == 1 and parts[0][0][0] == parts[0][0][-1] == "a":
                yield ord(letter), parts[0][0][1:-1]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._spells_ascii_as_is and word.isalpha() and word.islower():
            ids = self._merged(text)
        elif not (match := self._plain_word.fullmatch(text)):
            ids = self._encode_whole(text)
        elif match[2]:
            ids = self[match[1].encode()] + self[match[2].encode()]
        else:
            ids = self._merged(text.translate(self._spelling))
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer_json: str) -> CachingEncoder:
    """Return this worker's encoder. Spark reuses Python workers, so its cache spans tasks."""
    return CachingEncoder(tokenizer_json)


def _tokenize_and_split(
    tokenizer_json: str, window: int, eos_id: int, documents: Iterable[tuple]
) -> Iterator[tuple]:
    encoder = _get_worker_encoder(tokenizer_json)
    eos_bytes = array("I", [eos_id]).tobytes()
    for doc_id, text in documents:
        ids = encoder.encode(text) + eos_bytes
        num_tokens = len(ids) // ID_BYTES
        for start in range(0, num_tokens, window):
            length = min(window, num_tokens - start)
            yield doc_id, start, length, num_tokens, ids[
                ID_BYTES * start : ID_BYTES * (start + length)
            ]


def tokenize_documents(
    documents: DataFrame,
    window: int = 4096,
    tokenizer_path: str | os.PathLike[str] | None = None,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the ids every ``window`` tokens.

    A null or empty text yields one piece containing only ``eos_id``. Every row is tokenized, even
    if its id is null or duplicated. Other columns are ignored.

    Args:
        tokenizer_path: A JSON file for the ``tokenizers`` library. Its contents are shipped with
            the job, so executors do not need a local copy.

    Returns:
        ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
        ``doc_tokens`` and ``ids``, encoded as unsigned little-endian 32-bit integers.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    texts_df = repartition_if_small(
        documents.select(documents["doc_id"].cast("long"), text_bytes())
    )
    return map_rows(
        texts_df,
        partial(_tokenize_and_split, tokenizer_json, window, eos_id),
        _PIECE_SCHEMA,
    )
