"""Select documents that resemble a target distribution by importance resampling.

Two bag-of-n-grams models are fitted on hashed n-grams, one on the target documents and one on all
raw documents. A document's importance weight is the ratio of its probabilities under the two models.
Adding Gumbel noise to the log weights and taking the top k samples without replacement in proportion
to the weights (Xie et al., "Data selection for language models via importance resampling", 2023).

Low-quality text differs from the target in nearly every n-gram, which masks documents that differ in only a
few, such as those with some abusive words. A second pass therefore resamples the first pass's output, treating
it as the raw corpus. The first pass counts unigrams and bigrams. The second counts unigrams and stems, because
in languages with inflection or compounding, individual word forms are too rare to be significant. A task can
recompute from the document alone whether an earlier pass sampled it, so no join back to the texts is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    count,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rollbook.llm.arrays import run_bounds, slice_text_batches
from rollbook.llm.frames import (
    ROW_KEY,
    count_hash_buckets,
    drop_rows_by_key,
    join_annotations,
    map_texts,
    row_key,
    encode_utf8,
)
from rollbook.llm.words import (
    WITH_PUNCTUATION,
    Words,
    ngrams,
    hashes_to_buckets,
    split_words,
    hash_word_prefixes,
)
from rollbook.operators.ordering import assign_ids
from rollbook.scratch import materialize_with_metrics

# One in N positive examples is held out of the target model for unbiased evaluation of the sample.
HOLDOUT_MODULUS = 5
# Cost of a false negative relative to a false positive when tuning k on the labeled examples.
FALSE_NEGATIVE_COST = 3
# Maximum number of rank bins, which sets the resolution at which k is tuned.
_RANK_BINS = 10_000


class WeightingConfig(NamedTuple):
    """Per-pass settings for estimating log probability ratios and aggregating them over a document."""

    # Additive smoothing for bucket counts in both models, which shrinks the ratio of rare n-grams towards 1.
    pseudo_count: float
    # If set, weights are normalized to a document with this many n-grams to remove length bias.
    example_ngrams: int | None = None
    # Whether the models count an n-gram once per document.
    once_per_document: bool = False
    # A bucket's log ratio is zeroed unless its G statistic and absolute log ratio both reach these thresholds.
    min_deviance: float = 0.0
    min_log_ratio: float = 0.0
    # Features to extract: word n-gram sizes, and word prefix (stem) lengths in bytes.
    word_runs: Sequence[int] = (1, 2)
    stem_bytes: Sequence[int] = ()


STYLE_WEIGHTING = WeightingConfig(pseudo_count=3.0, example_ngrams=512)
RARE_TERM_WEIGHTING = WeightingConfig(
    pseudo_count=0.25,
    once_per_document=True,
    min_deviance=12.0,
    min_log_ratio=1.5,
    word_runs=(1,),
    stem_bytes=range(4, 9),
)
DEFAULT_PASSES = STYLE_WEIGHTING, RARE_TERM_WEIGHTING
DEFAULT_NUM_BUCKETS = 1 << 20


class _FittedPass(NamedTuple):
    """A fitted pass, which samples documents whose log weight plus the ``noise`` column is at least ``cutoff``."""

    log_ratios: Broadcast
    weighting: WeightingConfig
    noise: str
    cutoff: float = np.inf


class _Features(NamedTuple):
    """The row index and hash bucket of each n-gram in ``batch``."""

    batch: pa.RecordBatch
    rows: np.ndarray
    buckets: np.ndarray


def importance_resample(
    docs: DataFrame,
    examples: DataFrame,
    k: int | None = None,
    passes: Sequence[WeightingConfig] = DEFAULT_PASSES,
    buckets: int = DEFAULT_NUM_BUCKETS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Resample ``docs`` and return each row's id, ``kept``, ``last_pass``, and ``log_weight`` and ``rank`` in that pass.

    ``examples`` labels a subset of ids with a boolean ``wanted``; the positive examples define the target. Each
    pass keeps its top k. The last pass uses ``k`` if provided. Otherwise k is the sample size that best separates
    held-out positives from negatives, or all scored documents if there are no negatives. Each model is fitted on
    all of its documents, using ``buckets`` hash buckets. Features are case-sensitive and include punctuation.

    Texts are never truncated. Null, empty or blank text has a null weight, ranks last and is never kept.
    The noise depends only on ``seed`` and the row, so task retries are deterministic. Ties go to the smaller
    id; duplicate rows get consecutive ranks, and only the last pass can separate them. A row with a null id
    is scored but never used as an example. Null or unmatched examples have no effect, and conflicting labels
    are treated as negative. Other columns are ignored, and an empty corpus produces an empty result.
    """
    sample_df = _run_resampling_passes(
        docs, examples, id_col, text_col, k, passes, buckets, seed
    )
    return sample_df.select(
        col("doc_id").alias(id_col), "kept", "last_pass", "log_weight", "rank"
    )


def filter_by_importance(
    docs: DataFrame,
    examples: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`importance_resample` rejects.

    Each row is evaluated on its own text, even if its id is null or duplicated. Duplicate rows are either
    all kept or all dropped.
    """
    sample_df = _run_resampling_passes(docs, examples, id_col, text_col, **options)
    return drop_rows_by_key(docs, sample_df.where(~col("kept")), id_col, text_col)


def _run_resampling_passes(
    docs: DataFrame,
    examples: DataFrame,
    id_col: str,
    text_col: str,
    k: int | None = None,
    passes: Sequence[WeightingConfig] = DEFAULT_PASSES,
    buckets: int = DEFAULT_NUM_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return each row's key and id, with its weight, rank and ``kept`` flag from the last pass that scored it."""
    labels_df = examples.groupBy(col(id_col).cast("long").alias("doc_id")).agg(
        bool_and("wanted").alias("wanted")
    )
    texts_df = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        *row_key(id_col, text_col),
        encode_utf8(text_col),
    )
    texts_df = join_annotations(texts_df, labels_df, ["doc_id"])
    prior_passes = []
    rejected_dfs = []
    for pass_number, weighting in enumerate(passes, start=1):
        log_ratios = docs.sparkSession.sparkContext.broadcast(
            _fit_log_ratios(texts_df, prior_passes, weighting, buckets)
        )
        current_pass = _FittedPass(log_ratios, weighting, f"noise_{pass_number}")
        texts_df = texts_df.withColumn(
            current_pass.noise, _gumbel_noise(seed, pass_number)
        )
        weights_df = _score_documents(texts_df, prior_passes, current_pass, buckets)
        weights_df, metrics = materialize_with_metrics(
            weights_df, "weights", scored=count("log_weight")
        )
        ranked_df = assign_ids(
            weights_df.withColumn("order", -col("key")), 0, ["order", *ROW_KEY], "rank"
        )
        is_last = pass_number == len(passes)
        sample_size = min(
            (
                k
                if is_last and k is not None
                else _select_sample_size(ranked_df, metrics["scored"])
            ),
            metrics["scored"],
        )
        sample_df = ranked_df.withColumns(
            {"kept": col("rank") <= sample_size, "last_pass": lit(pass_number)}
        )
        if not is_last:
            cutoff = (
                sample_df.where("kept").agg(F.min("key")).first()[0]
                if sample_size
                else np.inf
            )
            rejected_dfs.append(sample_df.where(col("key") < cutoff))
            prior_passes = [*prior_passes, current_pass._replace(cutoff=cutoff)]
    return reduce(DataFrame.unionByName, rejected_dfs, sample_df)


def _fit_log_ratios(
    texts_df: DataFrame,
    prior_passes: Sequence[_FittedPass],
    weighting: WeightingConfig,
    buckets: int,
) -> np.ndarray:
    """Estimate each bucket's log probability ratio between the target documents and all documents."""

    def get_model_buckets(batch: pa.RecordBatch) -> np.ndarray:
        batch, rows, bucket_ids = _extract_sampled_features(
            batch, prior_passes, weighting, buckets
        )
        if weighting.once_per_document:
            pairs = np.sort(rows << 32 | bucket_ids)
            pairs = pairs[run_bounds(pairs)[:-1]]
            rows, bucket_ids = pairs >> 32, pairs & 0xFFFFFFFF
        return bucket_ids + buckets * np.asarray(batch["is_target"])[rows]

    is_target = (col("wanted") & ~_is_holdout()).eqNullSafe(True).alias("is_target")
    training_df = texts_df.select(
        "text", is_target, *(fitted_pass.noise for fitted_pass in prior_passes)
    )
    other_counts, target_counts = count_hash_buckets(
        training_df, get_model_buckets, 2 * buckets
    ).reshape(2, buckets)
    raw_counts = other_counts + target_counts
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log(
        (target_counts + weighting.pseudo_count)
        / (expected_counts + weighting.pseudo_count)
    )
    deviances = 2 * np.abs(target_counts * log_ratios - target_counts + expected_counts)
    is_significant = (deviances >= weighting.min_deviance) & (
        np.abs(log_ratios) >= weighting.min_log_ratio
    )
    return np.where(is_significant, log_ratios, 0).astype(np.float32)


def _score_documents(
    texts_df: DataFrame,
    prior_passes: Sequence[_FittedPass],
    current_pass: _FittedPass,
    buckets: int,
) -> DataFrame:
    """Compute this pass's ``log_weight`` and sampling ``key`` for the documents sampled by all ``prior_passes``."""
    passthrough_cols = ["doc_id", *ROW_KEY, "wanted"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features = _extract_sampled_features(
                batch, prior_passes, current_pass.weighting, buckets
            )
            weights, keys = _compute_weights_and_keys(features, current_pass)
            score_cols = {
                "log_weight": pa.array(weights, mask=np.isinf(weights)),
                "key": keys,
            }
            yield pa.record_batch(
                {name: features.batch[name] for name in passthrough_cols} | score_cols
            )

    return map_texts(
        texts_df,
        score_batches,
        "doc_id bigint, id bigint, tag int, wanted boolean, log_weight double, key double",
    )


def _select_sample_size(ranked_df: DataFrame, num_scored: int) -> int:
    """Return the largest sample size that minimizes the cost on examples not used to fit the target model."""
    bin_width = num_scored // _RANK_BINS + 1
    gain = when(~col("wanted"), -1).when(
        col("wanted") & _is_holdout(), FALSE_NEGATIVE_COST * HOLDOUT_MODULUS
    )
    validation_df = ranked_df.where(gain.isNotNull() & (col("rank") <= num_scored))
    gains = np.zeros(num_scored // bin_width + 2)
    for rank_bin, bin_gain in (
        validation_df.groupBy(ceil(col("rank") / bin_width)).agg(F.sum(gain)).collect()
    ):
        gains[rank_bin] = bin_gain
    cumulative_gains = np.cumsum(gains)
    return bin_width * int(
        np.flatnonzero(cumulative_gains == cumulative_gains.max())[-1]
    )


def _extract_sampled_features(
    batch: pa.RecordBatch,
    prior_passes: Sequence[_FittedPass],
    weighting: WeightingConfig,
    buckets: int,
) -> _Features:
    """Extract the features configured by ``weighting`` for the documents sampled by all ``prior_passes``."""
    words = split_words(batch["text"], WITH_PUNCTUATION, lower=False)
    is_sampled = np.ones(len(batch), bool)
    for fitted_pass in prior_passes:
        is_sampled &= (
            _compute_weights_and_keys(
                _extract_features(batch, words, fitted_pass.weighting, buckets),
                fitted_pass,
            )[1]
            >= fitted_pass.cutoff
        )
    features = _extract_features(batch, words, weighting, buckets)
    if is_sampled.all():
        return features
    feature_mask = is_sampled[features.rows]
    new_row_indices = np.cumsum(is_sampled) - 1
    return _Features(
        batch.filter(is_sampled),
        new_row_indices[features.rows[feature_mask]],
        features.buckets[feature_mask],
    )


def _extract_features(
    batch: pa.RecordBatch, words: Words, weighting: WeightingConfig, buckets: int
) -> _Features:
    grams = [ngrams(words, n) for n in weighting.word_runs] + [
        hash_word_prefixes(words, n) for n in weighting.stem_bytes
    ]
    rows = np.concatenate(
        [np.repeat(np.arange(len(batch)), np.diff(gram.offsets)) for gram in grams]
    )
    return _Features(
        batch,
        rows,
        hashes_to_buckets(np.concatenate([gram.hashes for gram in grams]), buckets),
    )


def _compute_weights_and_keys(
    features: _Features, fitted_pass: _FittedPass
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's log weight and sampling key (log weight plus noise); both are -inf if it has no words."""
    batch, rows, bucket_ids = features
    counts, sums = (
        np.bincount(rows, values, len(batch))
        for values in (None, fitted_pass.log_ratios.value[bucket_ids])
    )
    example_ngrams = fitted_pass.weighting.example_ngrams
    scale = example_ngrams / np.maximum(counts, 1) if example_ngrams else 1.0
    weights = np.where(counts > 0, sums * scale, -np.inf)
    return weights, weights + batch[fitted_pass.noise].to_numpy()


def _is_holdout() -> Column:
    return pmod(xxhash64("doc_id", lit("held out")), lit(HOLDOUT_MODULUS)) == 0


def _gumbel_noise(*seeds: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(*ROW_KEY, *map(lit, seeds)), 12) + 0.5
    ) / 2.0**52
    return -log(-log(uniform))
