"""Byte-level BPE vocabularies, and a per-task cache that avoids tokenizing the same word repeatedly."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# A task clears its cache at this many chunks (about 100 MB). Chunks over the length limit are not cached.
_CACHED_CHUNKS = 650_000
_MAX_CACHED_CHUNK_LENGTH = 64

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and all other bytes to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_SYMBOL = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(_BYTE_TO_SYMBOL)}

# Latin and Cyrillic letters that are unchanged by Unicode normalization and have a one-to-one lowercase mapping.
_PLAIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+")
_VALIDATION_TEXT = "One Café,  it's 12 ÉTÉ... \n\n (x) ſĳ end. "


def broadcast_vocabulary(
    spark: SparkSession, file_name: str, directory: str | None, validate: Callable
) -> Broadcast:
    """Read a ``tokenizers`` JSON file from ``directory`` (default ``$TOKENIZER_DIR``), then validate and broadcast it.

    The file only needs to exist on the driver.
    """
    tokenizer_json = Path(
        directory or os.environ.get("TOKENIZER_DIR", "."), file_name
    ).read_text(encoding="utf-8")
    validate(Vocabulary(tokenizer_json))
    return spark.sparkContext.broadcast(tokenizer_json)


def symbols_to_bytes(symbols: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")


class Vocabulary:
    """A parsed tokenizer definition and its pre-tokenizer, which splits text into words before BPE merges apply."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self.model = config["model"]
        self.merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in self.model["merges"]
        ]
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._normalizer, self._splitter = (
            self.tokenizer.normalizer,
            self.tokenizer.pre_tokenizer,
        )
        self.special_strings = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile(
            "|".join(map(re.escape, self.special_strings)) or "(?!)"
        )

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into words with one symbol per byte, excluding special tokens."""
        parts = self.special.split(text)
        parts = (
            map(self._normalizer.normalize_str, parts) if self._normalizer else parts
        )
        return [
            word for part in parts for word, _ in self._splitter.pre_tokenize_str(part)
        ]


class ChunkCache(dict):
    """Cache of tokenization results per *chunk*, the text from one word's leading space to the next word's.

    ``word_fn`` takes a single word in byte symbols and ``text_fn`` takes arbitrary text. Their results must be
    combinable with ``+``, like counts or lists. Plain words bypass the slow pre-tokenizer.
    """

    def __init__(
        self, vocabulary: Vocabulary, word_fn: Callable, text_fn: Callable
    ) -> None:
        self._of_word = word_fn
        self._of_text = text_fn
        self._of_ending = lru_cache(1024)(text_fn)
        sample = "".join(vocabulary.words(" A"))
        self._lowers = sample.endswith("a")
        self._space = sample[:-1]
        self._opening_space = re.compile(rf" (?!\s|\Z|{vocabulary.special.pattern})")
        self._other_space = re.compile(rf" (?:\s|\Z|{vocabulary.special.pattern})")

    @classmethod
    def check(cls, vocabulary: Vocabulary) -> None:
        """Raise ``ValueError`` unless the vocabulary is byte-level and no word spans a chunk boundary."""
        words_per_chunk = cls(vocabulary, lambda word: [word], vocabulary.words).parts(
            _VALIDATION_TEXT
        )
        has_alpha_special_token = any(
            token[0].isalpha() for token in vocabulary.special_strings
        )
        if has_alpha_special_token or list(chain(*words_per_chunk)) != vocabulary.words(
            _VALIDATION_TEXT
        ):
            raise ValueError(
                "Counting needs a byte-level BPE vocabulary that splits text into words"
            )

    def parts(self, text: str) -> Iterator:
        """Return an iterator over the result for each chunk of ``text``, in order."""
        text = text if self._space else text.replace("\n", " ")
        chunks = iter(
            self._opening_space.split(text)
            if self._other_space.search(text)
            else text.split(" ")
        )
        return chain([self._of_text(next(chunks))], map(self.__getitem__, chunks))

    def __missing__(self, chunk: str):
        if len(chunk) > _MAX_CACHED_CHUNK_LENGTH:
            return self._of_text(" " + chunk)
        word = chunk.rstrip(string.punctuation)
        if not _PLAIN_WORD_PATTERN.fullmatch(word):
            result = self._of_text(" " + chunk)
        elif suffix := chunk[len(word) :]:
            result = self[word] + self._of_ending(suffix)
        elif self._lowers and word != word.lower():
            result = self[word.lower()]
        else:
            symbols = (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)
            )
            result = self._of_word(self._space + symbols)
        if len(self) >= _CACHED_CHUNKS:
            self.clear()
        self[chunk] = result
        return result
