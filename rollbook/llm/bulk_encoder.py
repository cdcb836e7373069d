"""Batch tokenization that produces the same token IDs as ``tokenizers`` at a fraction of the cost."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from rollbook.llm.arrays import concat_text_bytes, counts_to_offsets
from rollbook.llm.vocabulary import Vocabulary, symbols_to_bytes

# Pre-tokenization regex that byte-level BPE uses to split text into words.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 leading bytes that never start a whitespace character. A space before one always starts a word.
_WORD_START_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# A stable chunk is a leading space followed by characters classified identically in all Unicode versions in use:
# Latin, Greek, Cyrillic, punctuation, kana, and the original Han and Hangul ranges.
_STABLE_UNICODE_RANGES = r"\x{C0}-\x{52F}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
_STABLE_CHUNK_PATTERN = rf"\A [0-9A-Za-z{_STABLE_UNICODE_RANGES}][\x00-\xBF\x{{2000}}-\x{{206F}}\x{{3041}}-\x{{30FF}}{_STABLE_UNICODE_RANGES}]*\z"


class BulkEncoder:
    """Splits texts into chunks at the spaces that start words, and encodes each distinct chunk once.

    Most chunks are encoded in one ``tiktoken`` call using the vocabulary's merges. Chunks on which the libraries
    might disagree, such as those with special tokens or newer Unicode characters, fall back to ``tokenizers``.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        symbol_to_id = vocabulary.model["vocab"]
        ranked_symbols = [
            *(symbol for symbol in symbol_to_id if len(symbol) == 1),
            *map("".join, vocabulary.merges),
        ]
        ranks = {
            symbols_to_bytes(symbol): rank for rank, symbol in enumerate(ranked_symbols)
        }
        self._encoding = tiktoken.Encoding(
            "bulk",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._ids = np.array(
            [symbol_to_id[symbol] for symbol in ranked_symbols], np.uint32
        )
        self._lengths = np.array(list(map(len, ranked_symbols)))
        special_start_bytes = [text.encode()[0] for text in vocabulary.special_strings]
        self._opens_word = np.isin(
            np.arange(256), np.setdiff1d(list(_WORD_START_BYTES), special_start_bytes)
        )

    @staticmethod
    def check(vocabulary: Vocabulary) -> None:
        """Raise ``ValueError`` unless ``tokenizers`` and ``tiktoken`` agree on this vocabulary.

        ``tokenizers`` ranks merge pairs, while ``tiktoken`` ranks the merged bytes. The two are equivalent
        if every token encodes to itself.
        """
        tokenizer = vocabulary.tokenizer
        pre_tokenizer = vocabulary.tokenizer.pre_tokenizer
        splits_match = (
            getattr(pre_tokenizer, "use_regex", False)
            and not pre_tokenizer.add_prefix_space
        )
        merges_match = all(
            len(tokenizer.model.tokenize(left + right)) == 1
            for left, right in vocabulary.merges
        )
        if tokenizer.normalizer is not None or not (splits_match and merges_match):
            raise ValueError(
                "Packing needs a plain byte-level BPE vocabulary, without a normalizer or word ends"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of ``texts`` and each text's start offset, followed by the total count."""
        data, text_offsets = concat_text_bytes(texts)
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(byte_values[:-1] == ord(" "))
        is_boundary[space_offsets] = self._opens_word[byte_values[space_offsets + 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        chunks = chunks.dictionary_encode()

        is_stable = pc.match_substring_regex(chunks.dictionary, _STABLE_CHUNK_PATTERN)
        for special_token in self._vocabulary.special_strings:
            is_stable = pc.and_not(
                is_stable, pc.match_substring(chunks.dictionary, special_token)
            )
        is_stable = np.asarray(is_stable)
        encode = self._vocabulary.tokenizer.encode
        fallback_ids = [
            encode(chunk, add_special_tokens=False).ids
            for chunk in chunks.dictionary.filter(~is_stable).to_pylist()
        ]
        bulk_ids = self._in_one_call(chunks.dictionary.filter(is_stable))
        encoded_chunks = pa.concat_arrays(
            [bulk_ids, pa.array(fallback_ids, bulk_ids.type)]
        )

        encoded_indices = (
            np.where(
                is_stable, np.cumsum(is_stable), len(bulk_ids) + np.cumsum(~is_stable)
            )
            - 1
        )
        token_ids = encoded_chunks.take(encoded_indices[chunks.indices.to_numpy()])
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _in_one_call(self, chunks: pa.Array) -> pa.LargeListArray:
        data, offsets = concat_text_bytes(chunks)
        ranks = self._encoding.encode_to_numpy(data.decode(), disallowed_special=())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._lengths[ranks]), offsets),
            self._ids[ranks],
        )
