"""Count byte-pair encoding (BPE) tokens without generating token ids."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import StructType

from rollbook.llm.arrays import slice_text_batches
from rollbook.llm.frames import map_texts
from rollbook.llm.vocabulary import ChunkCache, Vocabulary, broadcast_vocabulary


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``, without a shuffle.

    Counts match the ``tokenizers`` output for the byte-level BPE file ``vocabulary`` in ``tokenizer_dir`` (default
    ``$TOKENIZER_DIR``) with no special tokens added. A special token that appears in a text counts as one token.

    Texts are never truncated, and a null or empty text has zero tokens. Ties between equal pairs are merged
    leftmost first. Rows are counted independently, even with null or duplicate ids. Other columns are
    ignored, and empty input returns an empty result.
    """
    vocabulary_broadcast = broadcast_vocabulary(
        docs.sparkSession, vocabulary, tokenizer_dir, ChunkCache.check
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = None
        for batch in slice_text_batches(batches):
            cache = (
                _build_token_count_cache(Vocabulary(vocabulary_broadcast.value))
                if cache is None
                else cache
            )
            n_tokens = [sum(cache.parts(text)) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {"id": batch["id"], "n_bytes": batch["n_bytes"], "n_tokens": n_tokens}
            )

    text = coalesce(text_col, lit(""))
    texts = docs.select(col(id_col), octet_length(text).cast("long"), text).toDF(
        "id", "n_bytes", "text"
    )
    schema = StructType(texts.schema.fields[:2]).add("n_tokens", "long")
    return map_texts(texts, count_batch_tokens, schema).withColumnRenamed("id", id_col)


def bpe_merged_length(
    symbols: list[str | None], ranks: dict[tuple[str, str], int]
) -> int:
    """Return the number of symbols left after applying all possible BPE merges, lowest rank first.

    Candidate pairs are stored in a heap and symbols in a doubly linked list, so an n-byte word takes O(n log n).
    Merges leave stale heap entries, which are detected by a rank mismatch and skipped when popped.
    ``symbols`` is modified in place and should not be reused.
    """
    size = len(symbols)
    get_rank = ranks.get
    n_merges = 0
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The None sentinel is both the last symbol's successor and, at index -1, the first symbol's predecessor.
    symbols.append(None)
    successors = list(range(1, size + 1))
    predecessors = list(range(-1, size))
    while heap:
        rank, left = heappop(heap)
        right = successors[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = predecessors[left]
        next_index = successors[right]
        successors[left], predecessors[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return size - n_merges


def _build_token_count_cache(vocabulary: Vocabulary) -> ChunkCache:
    ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
    word_suffix = vocabulary.model.get("end_of_word_suffix") or ""

    def count_word_tokens(word: str) -> int:
        symbols = list(word)
        symbols[-1] += word_suffix
        return bpe_merged_length(symbols, ranks)

    def count_text_tokens(text: str) -> int:
        return len(vocabulary.special.findall(text)) + sum(
            map(count_word_tokens, vocabulary.words(text))
        )

    return ChunkCache(vocabulary, count_word_tokens, count_text_tokens)
