"""Exact Jaccard self-join of word shingles by prefix filtering.

Under a global shingle ordering, two sufficiently similar sets must share a shingle in their prefixes.
Rare shingles sort first to minimize the number of candidates. Candidate pairs pass through length,
positional and suffix filters and are then verified once (Xiao et al., "Efficient similarity joins
for near duplicate detection", 2008).

Each shingle is encoded as a *token*: its frequency level in the high bits and a 57-bit hash in the low bits,
so rare tokens sort first. Frequencies are estimated with hash bucket counts over all documents. Bucket
collisions only make filtering less effective; any ordering gives the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    first,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.llm.arrays import counts_to_offsets, run_bounds, slice_text_batches
from rollbook.llm.frames import (
    count_hash_buckets,
    join_annotations,
    map_texts,
    encode_utf8,
)
from rollbook.llm.words import (
    NON_WHITESPACE,
    Ngrams,
    ngrams,
    hashes_to_buckets,
    split_words,
)
from rollbook.operators.components import connected_components, map_to_components
from rollbook.operators.keys import skew_aware_join
from rollbook.scratch import (
    materialize,
    materialize_and_release,
    materialize_with_count,
    materialize_with_metrics,
)

_HASH_BITS = 57
# Each token's postings are salted into blocks of about 2 ** _BLOCK_LEVEL rows to avoid skew from frequent tokens.
_BLOCK_LEVEL = 8
# Approximate number of shingles per verification group (cell).
_CELL_SHINGLES = 1 << 20
_SUFFIX_FILTER_DEPTH = 2


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's set contains its
    distinct n-grams of ``shingle_words`` words, or its whole word sequence if that is shorter. ``counters``
    is the number of buckets in the frequency table, which is broadcast at one byte per bucket.

    Texts are never truncated. Null, empty or blank texts have empty sets and match nothing, and rows
    with a null id match nothing either. The ``threshold`` is inclusive. Rows that share an id are
    treated as one node with the matches of all its texts. Other columns are ignored, and empty input
    produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        id_col: str = "doc_id",
        text_col: str = "text",
        counters: int = 1 << 21,
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words must be positive"
            )
        self._id_col = id_col
        self._shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._texts = docs.select(
            col(id_col).cast("long").alias("id"), encode_utf8(text_col)
        )
        frequencies = count_hash_buckets(
            self._texts,
            lambda batch: hashes_to_buckets(
                _shingle_sets(batch["text"], shingle_words).hashes, counters
            ),
            counters,
        )
        self._levels = docs.sparkSession.sparkContext.broadcast(
            _frequency_levels(frequencies)
        )
        self._signatures = materialize(self._sign(), "signatures")
        self._postings = materialize(
            self._with_reach(self._shared_postings()), "postings"
        )

    def members(self) -> DataFrame:
        """Return each input row's id, ``n_shingles`` and ``set_id`` (the smallest id with the same shingle set)."""
        duplicates = self._signatures.groupBy("digest").agg(
            F.min("id").alias("first"), count("id").alias("count")
        )
        duplicates = materialize(duplicates.where(col("count") > 1), "copies")
        joined = skew_aware_join(
            self._signatures.drop("prefix"),
            duplicates.drop("count"),
            ["digest"],
            counts=duplicates,
        )
        set_id = coalesce(when(_is_matchable(), col("first")), "id")
        return joined.select(
            col("id").alias(self._id_col),
            col("size").alias("n_shingles"),
            set_id.alias("set_id"),
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``set_id`` values ``a`` < ``b`` and their ``jaccard``.

        A group of m near-duplicates produces about m ** 2 / 2 pairs. :meth:`classes` does not need them all.
        """
        postings = self._postings.withColumn("class", col("id"))
        return self._verify(self._candidates(postings, postings))

    def classes(self) -> DataFrame:
        """Return each input row's id, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

        Each set is first compared with a few hub sets for its prefix tokens, which clusters near-duplicates
        in linear time. The full join then covers every pair that is still in different clusters.
        """
        hub_candidates = materialize(self._hub_candidates(), "probes")
        components = connected_components(
            materialize(self._verify(hub_candidates), "links")
        )
        postings = map_to_components(
            self._postings.withColumn("class", col("id")), "class", components
        )
        postings = materialize(postings, "postings")
        unverified = self._candidates(
            _exclude_largest_cluster(postings), postings
        ).join(hub_candidates, ["a", "b"], "left_anti")
        matches, match_count = materialize_with_count(
            self._verify(unverified).select("a", "b"), "links"
        )
        if match_count:
            components = connected_components(matches.union(components))
        return map_to_components(
            self.members(), "set_id", components
        ).withColumnRenamed("set_id", "component_id")

    def _sign(self) -> DataFrame:
        """Compute each row's signature: the size, 128-bit digest and prefix of its token set."""
        shingle_words = self._shingle_words
        levels = self._levels
        threshold = self._threshold

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                token_sets = _token_sets(batch["text"], shingle_words, levels.value)
                sizes = np.array([len(tokens) for tokens in token_sets])
                max_missing = (
                    sizes
                    * (threshold.denominator - threshold.numerator)
                    // threshold.denominator
                )
                prefix_lengths = np.minimum(max_missing + 1, sizes)
                prefixes = np.concatenate(
                    [
                        tokens[:length]
                        for tokens, length in zip(token_sets, prefix_lengths)
                    ]
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "size": sizes,
                        "digest": [
                            xxhash.xxh3_128_digest(tokens) for tokens in token_sets
                        ],
                        "prefix": pa.ListArray.from_arrays(
                            counts_to_offsets(prefix_lengths), prefixes
                        ),
                    }
                )

        return map_texts(
            self._texts,
            compute_signatures,
            "id bigint, size bigint, digest binary, prefix array<bigint>",
        )

    def _shared_postings(self) -> DataFrame:
        """Build an inverted index of the distinct sets' prefix tokens, dropping rare tokens that occur only once."""
        sets = self._signatures.where(_is_matchable()).groupBy("digest", "size")
        sets = sets.agg(F.min("id").alias("id"), first("prefix").alias("prefix"))
        postings = sets.select(
            "id", "size", posexplode("prefix").alias("position", "token")
        )
        postings = postings.withColumn("block", pmod(xxhash64("id"), _block_count()))
        block_size = count("*").over(Window.partitionBy("token", "block"))
        return (
            postings.withColumn("shared", (block_size > 1) | (_block_count() > 1))
            .where("shared")
            .drop("shared")
        )

    def _with_reach(self, postings: DataFrame) -> DataFrame:
        """Add each set's ``last`` prefix token and the token, if any, by which its mismatch budget is ``spent``.

        The budget is the number of tokens that the smaller set of a matching pair may leave unshared. Once more
        tokens than that appear in no other prefix, the set cannot match an equal or larger set whose prefix
        extends that far. This exact count prunes pairs that share only a phrase too rare to register in the
        frequency table.
        """
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        max_missing = expr(
            f"size * {denominator - numerator} div {denominator + numerator}"
        )
        probe_position = ((max_missing + F.size("prefix") - 1) / 2).cast("int")
        bounds = struct(
            probe_position.alias("position"),
            get("prefix", probe_position).alias("token"),
            element_at("prefix", -1).alias("last"),
        )
        sets = self._signatures.where(_is_matchable()).groupBy("id")
        sets = sets.agg(
            when(F.min("digest") == F.max("digest"), first(bounds)).alias("marks")
        )
        shared_count = count_if(col("position") <= col("marks.position")).over(
            Window.partitionBy("id")
        )
        cutoff_token = when(
            col("marks.position") + 1 - shared_count > max_missing, col("marks.token")
        )
        return postings.join(sets, "id").select(
            *postings.columns, "marks.last", cutoff_token.alias("spent")
        )

    def _hub_candidates(self) -> DataFrame:
        """Pair each set with two hub sets for its first eligible token at each frequency level.

        One hub has the fewest rarer shingles, which is typical of the original among edited copies. The other
        is chosen arbitrarily by hash.
        """
        hubs = self._postings.groupBy("token").agg(
            count("*").alias("sets"),
            array(
                F.min(_posting_struct()),
                min_by(_posting_struct(), xxhash64("id", lit("hub"))),
            ).alias("hubs"),
        )
        hubs = hubs.where(col("sets") > 1).select(
            "token", posexplode("hubs").alias("kind", "other")
        )
        candidates = self._postings.join(
            _replicate_across_blocks(hubs), ["token", "block"]
        ).where(self._may_link())
        first_per_level = candidates.groupBy(
            "id", "kind", _token_frequency_level()
        ).agg(F.min(_candidate_pair_struct()).alias("meeting"))
        return _deduplicate_pairs(first_per_level)

    def _candidates(self, probe_postings: DataFrame, postings: DataFrame) -> DataFrame:
        """Return pairs from different clusters that share a token in ``probe_postings`` and pass the filters."""
        probes = probe_postings.select(
            "token", col("class").alias("other_class"), _posting_struct().alias("other")
        )
        candidates = postings.join(_replicate_across_blocks(probes), ["token", "block"])
        candidates = candidates.where(
            (col("class") != col("other_class")) & self._may_link()
        )
        return _deduplicate_pairs(
            candidates.select(_candidate_pair_struct().alias("meeting"))
        )

    def _may_link(self) -> Column:
        """Build a predicate from the length filter, the positional filter and the bounds from :meth:`_with_reach`.

        The positional filter assumes that the pair shares no earlier token.
        """
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        size = col("size")
        other_size = col("other.size")
        length_filter = denominator * least(size, other_size) >= numerator * greatest(
            size, other_size
        )
        max_overlap = least(size - col("position"), other_size - col("other.position"))
        positional_filter = (numerator + denominator) * max_overlap >= numerator * (
            size + other_size
        )
        exceeds_budget = (size <= other_size) & (col("spent") <= col("other.last"))
        exceeds_budget |= (other_size <= size) & (col("other.spent") <= col("last"))
        return (
            (col("id") != col("other.id"))
            & length_filter
            & positional_filter
            & ~exceeds_budget.eqNullSafe(True)
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold.

        Pairs from the same blocks are grouped into one cell, which receives each text only once.
        """
        shingle_words = self._shingle_words
        levels = self._levels
        threshold = self._threshold

        def verify_pairs(pairs: pa.Table, texts: pa.Table) -> pa.Table:
            sets_by_id = defaultdict(list)
            for batch in slice_text_batches(texts.to_batches()):
                token_sets = _token_sets(batch["text"], shingle_words, levels.value)
                for doc_id, tokens in zip(batch["id"].to_pylist(), token_sets):
                    sets_by_id[doc_id].append(tokens)
            similarities = [
                max(
                    _verify_jaccard(x, y, token, threshold)
                    for x, y in product(sets_by_id[a], sets_by_id[b])
                )
                for a, b, token in zip(
                    *(pairs[name].to_numpy().tolist() for name in ("a", "b", "token"))
                )
            ]
            scored_pairs = pairs.select(["a", "b"]).append_column(
                "jaccard", pa.array(similarities, pa.float64())
            )
            return scored_pairs.filter(np.array(similarities) > 0)

        candidates, metrics = materialize_with_metrics(
            candidates, "candidates", work=zeroifnull(F.sum("shingles"))
        )
        pairs = candidates.select(
            pmod("tile", lit(metrics["work"] // _CELL_SHINGLES + 1)).alias("cell"), "*"
        )
        required_ids = pairs.select(
            "cell", explode(array("a", "b")).alias("id")
        ).distinct()
        texts = (
            join_annotations(self._texts, required_ids, ["id"], "inner")
            .repartition("cell")
            .distinct()
        )
        cogrouped = (
            pairs.select("cell", "a", "b", "token")
            .groupBy("cell")
            .cogroup(texts.groupBy("cell"))
        )
        return cogrouped.applyInArrow(
            verify_pairs, "a bigint, b bigint, jaccard double"
        )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the document with the smallest id in each :class:`JaccardJoin` cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Different texts with the same id are kept or dropped
    together, and rows with a null id are always kept.
    """

    def find_duplicate_ids() -> DataFrame:
        clusters = (
            JaccardJoin(docs, id_col=id_col, text_col=text_col, **options)
            .classes()
            .dropna(subset=id_col)
        )
        ids = clusters.groupBy(id_col).agg(
            F.min("component_id").alias("first"), count("*").alias("rows")
        )
        return ids.withColumn("is_copy", col(id_col) != col("first")).where(
            col("is_copy") | (col("rows") > 1)
        )

    duplicate_ids = materialize_and_release(
        docs.sparkSession, find_duplicate_ids, "copies"
    )
    unique_docs = join_annotations(
        docs, duplicate_ids.select(id_col), [id_col], "left_anti"
    ).select(docs["*"])
    repeated_ids = duplicate_ids.where(~col("is_copy")).select(id_col)
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = join_annotations(docs, repeated_ids, [id_col], "left_semi").select(
        docs["*"]
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_col, text_col]))


def hamming_lower_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return a lower bound on the Hamming distance between two sorted sets (the suffix filter).

    Both sets are split at the middle token of ``y``. On each side, the distance is at least the length difference.
    """
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    middle = len(y) // 2
    split = int(x.searchsorted(y[middle]))
    shared = int(split < len(x) and x[split] == y[middle])
    left_bound = hamming_lower_bound(x[:split], y[:middle], depth - 1)
    return (
        left_bound
        + 1
        - shared
        + hamming_lower_bound(x[split + shared :], y[middle + 1 :], depth - 1)
    )


def _verify_jaccard(
    x: np.ndarray, y: np.ndarray, token: int, threshold: Fraction
) -> float:
    """Return the Jaccard similarity of two sorted sets joined on ``token``, or 0 if it is below ``threshold``."""
    total = len(x) + len(y)
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_distance = total * (denominator - numerator) // (denominator + numerator)
    i = int(x.searchsorted(token))
    j = int(y.searchsorted(token))
    if (
        not (len(x) and len(y))
        or abs(i - j) + hamming_lower_bound(x[i:], y[j:], _SUFFIX_FILTER_DEPTH)
        > max_distance
    ):
        return 0.0
    overlap = np.count_nonzero(x.take(x.searchsorted(y), mode="clip") == y)
    return overlap / (total - overlap) if total - 2 * overlap <= max_distance else 0.0


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Ngrams:
    hashes, offsets = ngrams(
        split_words(texts, NON_WHITESPACE), shingle_words, whole_if_short=True
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = run_bounds(
        hashes, np.repeat(np.arange(len(texts)), np.diff(offsets))
    )[:-1]
    return Ngrams(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))


def _token_sets(
    texts: pa.Array, shingle_words: int, levels: np.ndarray
) -> list[np.ndarray]:
    hashes, offsets = _shingle_sets(texts, shingle_words)
    tokens = (
        levels[hashes_to_buckets(hashes, len(levels))].astype(np.int64) << _HASH_BITS
    )
    tokens |= (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    return [np.sort(tokens[start:end]) for start, end in pairwise(offsets.tolist())]


def _frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Return the log2 of each bucket count after subtracting the collision noise from rare shingles."""
    median = np.median(counts)
    return np.ceil(
        np.log2(np.maximum(counts - median - 4 * np.sqrt(median), 1))
    ).astype(np.uint8)


def _exclude_largest_cluster(postings: DataFrame) -> DataFrame:
    """Drop the postings in each token's largest cluster.

    No cross-cluster pair is lost, because at least one of its sets is outside that cluster.
    """
    cluster_sizes = postings.groupBy("token", "class").count()
    token_stats = cluster_sizes.groupBy("token").agg(
        count("*").alias("classes"),
        F.max(struct("count", "class"))["class"].alias("largest"),
    )
    multi_cluster_tokens = _replicate_across_blocks(
        token_stats.where(col("classes") > 1)
    )
    return postings.join(multi_cluster_tokens, ["token", "block"]).where(
        col("class") != col("largest")
    )


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("meeting.a", "meeting.b")
        .agg(F.min("meeting").alias("first"))
        .select("first.*")
    )


def _replicate_across_blocks(token_rows: DataFrame) -> DataFrame:
    """Replicate each row to every block of its token.

    The merge join hint is needed because Spark's size estimate ignores the replication.
    """
    return token_rows.withColumn(
        "block", explode(sequence(lit(0), _block_count() - 1))
    ).hint("merge")


def _is_matchable() -> Column:
    return col("id").isNotNull() & (col("size") > 0)


def _posting_struct() -> Column:
    return struct("position", "id", "size", "block", "last", "spent")


def _candidate_pair_struct() -> Column:
    return struct(
        "token",
        least("id", "other.id").alias("a"),
        greatest("id", "other.id").alias("b"),
        xxhash64(
            "token", least("block", "other.block"), greatest("block", "other.block")
        ).alias("tile"),
        (col("size") + col("other.size")).alias("shingles"),
    )


def _token_frequency_level() -> Column:
    return shiftright("token", _HASH_BITS)


def _block_count() -> Column:
    exponent = greatest(_token_frequency_level() - _BLOCK_LEVEL, lit(0)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), exponent)
