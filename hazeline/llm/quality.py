"""A quality classifier that combines each document's text features with a site-level prior.

For each fault type, a logistic regression on style features and marker terms gives a likelihood ratio. The prior
comes from hierarchical empirical Bayes: a path's fault rate is shrunk towards its host's, and the host's towards the
corpus rate, each with a strength estimated from the between-group variance. A site with many documents therefore
decides borderline cases, while a site with three pages has little effect. The rates are grouped sums over all
documents, and no text is shuffled.

Null text is treated as empty. A null host or path forms its own group. Every row is scored, including duplicates
and rows with a null id. Null labels are ignored, and a document with conflicting labels counts as positive (faulty).
A fault without both positive and negative examples is never predicted.

Texts are scored in full regardless of length, other columns are ignored, and empty input produces empty output.
"""

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.arrays import (
    changes,
    distinct_per_row,
    from_binary,
    mix64,
    read_uint64_at,
    parent_indices,
    pieces,
    find_sorted_indices,
)
from hazeline.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key,
    text_or_empty,
)
from hazeline.llm.logistic import Examples, LinearModel, fit
from hazeline.llm.words import SPLIT_ON_PUNCTUATION, Words, shingle_hashes, split_words
from hazeline.operators.joins import lookup
from hazeline.runtime import materialize, repartition_fixed

MAX_TRAINING_ROWS = 20_000
MARKERS_PER_FAULT = 1_000
_STEM_BYTES = (4, 5, 6, 7, 8, 10, 12)
# Minimum precision, and log-likelihood ratio against the base rate, for a word or stem to be selected as a marker.
_MARKER_PRECISION, _MARKER_EVIDENCE = 0.6, 10.0
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "#$%&*+=^~",
    "|/\\<>[]{}_",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next((k + 1 for k, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 0)
    for byte in range(256)
)
_FILTER_BITS = 18
_MIN_RATE = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Sorted marker hashes, plus each fault's classifier and training base rate (``None`` if not fitted)."""

    markers: np.ndarray
    classifiers: Mapping[str, tuple[LinearModel, float] | None]


def url_levels(url: Column | str) -> list[Column]:
    """Extract the host and first path segment of a URL. Missing parts are null."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return [
        F.regexp_replace(F.lower(host), r"^(www|m)\.", ""),
        F.get(F.split(path, "/"), 1),
    ]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    faults: Mapping[str, Column],
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train a classifier per fault. Each of ``faults`` is a condition on ``labels``, which must include ``doc_id``.

    Uses at most ``max_rows`` labelled documents, sampled by a hash of their id. Identical texts are deduplicated.
    """
    flags = [f"fault_{i}" for i in range(len(faults))]
    binary_labels = labels.select(
        "doc_id",
        *[fault.cast("int").alias(flag) for flag, fault in zip(flags, faults.values())],
    )
    max_flags = [F.max(flag).alias(flag) for flag in flags]
    sampled_labels = (
        binary_labels.groupBy("doc_id")
        .agg(*max_flags)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = sample.groupBy("doc_id").agg(F.max("text").alias("text"), *max_flags)
    sample = materialize(
        repartition_fixed(sample.groupBy("text").agg(*max_flags).fillna(-1))
    )

    markers = _select_markers(sample, flags)
    schema = (
        "text_hash bigint, style array<double>, markers array<bigint>, "
        + ", ".join(f"{f} int" for f in flags)
    )
    hashed_sample = sample.withColumn("text_hash", F.xxhash64("text"))
    table = (
        hashed_sample.mapInArrow(partial(_extract_features, markers, flags), schema)
        .toArrow()
        .sort_by("text_hash")
    )
    return QualityModel(
        markers,
        {
            name: _fit_fault_classifier(table, flag, len(markers))
            for name, flag in zip(faults, flags)
        },
    )


def score_quality(
    docs: DataFrame, model: QualityModel, levels: Sequence[Column | str]
) -> DataFrame:
    """Score every row, returning ``doc_id``, a ``keep`` flag and, per fault, ``<fault>_evidence`` (the text's
    log-likelihood ratio), ``<fault>_prior`` (the site's fault rate) and ``<fault>_probability``.

    ``levels`` defines the site hierarchy from coarsest to finest, as in :func:`url_levels`. A row is kept unless
    any fault's probability exceeds 0.5.
    """
    scored = _with_quality_scores(docs, model, levels)
    score_cols = [
        f"{fault}_{metric}"
        for fault in model.classifiers
        for metric in ("evidence", "prior", "probability")
    ]
    return scored.select("doc_id", "keep", *score_cols)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, levels: Sequence[Column | str]
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` keeps, unchanged."""
    join_keys = [*DOCUMENT_KEY, "site_hash"]
    rejected = broadcast_if_small(
        _with_quality_scores(docs, model, levels)
        .filter(~F.col("keep"))
        .select(join_keys)
        .distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *document_key(), _site_hash(levels)
    )
    return lookup(keyed_docs, rejected, join_keys, "anti").select("row.*")


def with_site_priors(
    df: DataFrame, levels: Sequence[str], probabilities: Mapping[str, Column]
) -> DataFrame:
    """Add a prior column for each of the per-row ``probabilities``: the smoothed rate over the site's other rows.

    At each level the rate is ``(sum + strength * parent rate) / (count + strength)``. The row itself is excluded from
    the sum and count (leave-one-out) to avoid double-counting its evidence. ``df`` is read twice.
    """
    sum_cols = {name: f"{name}_sum" for name in probabilities}
    sum_aggs = [F.sum(column).alias(column) for column in ("count", *sum_cols.values())]
    row_stats = df.select(
        *levels,
        F.lit(1).alias("count"),
        *[probabilities[name].alias(sum_cols[name]) for name in probabilities],
    )
    site_stats = materialize(row_stats.groupBy(*levels).agg(*sum_aggs))
    corpus_stats = site_stats.agg(*sum_aggs).first()
    # Each pair of expressions holds the group's rate and the row's leave-one-out (LOO) rate.
    rates = {
        name: (
            F.lit(
                ((corpus_stats[sum_cols[name]] or 0) + 0.5)
                / ((corpus_stats["count"] or 0) + 1)
            ),
        )
        * 2
        for name in probabilities
    }
    group_stats = None
    for depth in range(1, len(levels) + 1):
        level_cols = {
            column: f"{column}_{depth}" for column in ("count", *sum_cols.values())
        }
        level_stats = (
            site_stats.groupBy(*levels[:depth])
            .agg(*sum_aggs)
            .withColumnsRenamed(level_cols)
        )
        group_stats = materialize(
            level_stats
            if group_stats is None
            else lookup(level_stats, group_stats, levels[: depth - 1])
        )
        count, totals = F.col(level_cols["count"]), {
            name: F.col(level_cols[sum_cols[name]]) for name in probabilities
        }
        strengths = group_stats.agg(
            *[
                _estimate_prior_strength(totals[name], count, rates[name][0])
                for name in probabilities
            ]
        ).first()
        for (name, (parent_rate, parent_loo_rate)), strength in zip(
            list(rates.items()), strengths
        ):
            loo_rate = (
                totals[name] - probabilities[name] + strength * parent_loo_rate
            ) / (count - 1 + strength)
            rates[name] = (totals[name] + strength * parent_rate) / (
                count + strength
            ), loo_rate
    joined = df if group_stats is None else lookup(df, group_stats, levels)
    return joined.select(
        *df.columns,
        *[_clamp_rate(rates[name][1]).alias(name) for name in probabilities],
    )


def _estimate_prior_strength(
    total: Column, count: Column, parent_rate: Column
) -> Column:
    """Estimate the prior's weight in documents from the overdispersion of group rates (method of moments)."""
    dispersion = F.pow(total - count * parent_rate, 2) / (
        count * _clamp_rate(parent_rate) * (1 - _clamp_rate(parent_rate))
    )
    correlation = F.try_divide(
        F.sum(F.when(count > 1, (dispersion - 1) / count)), F.sum(1 - 1 / count)
    )
    return 1 / F.least(F.greatest(correlation, F.lit(_MIN_RATE)), F.lit(0.5)) - 1


def _clamp_rate(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))


def _posterior(evidence_col: str, prior: Column) -> Column:
    return 1 / (1 + F.exp(-F.col(evidence_col)) * (1 - prior) / prior)


def _site_hash(levels: Sequence[Column | str]) -> Column:
    return F.xxhash64(
        F.lit(0), *[part for level in levels for part in (F.isnull(level), level)]
    ).alias("site_hash")


def _with_quality_scores(
    docs: DataFrame, model: QualityModel, levels: Sequence[Column | str]
) -> DataFrame:
    level_names = [f"level_{i}" for i in range(len(levels))]
    level_cols = [
        (F.col(level) if isinstance(level, str) else level).alias(name)
        for level, name in zip(levels, level_names)
    ]
    texts = docs.select(
        *document_key(), _site_hash(levels), *level_cols, text_or_empty().alias("text")
    )
    schema = (
        texts.drop("text")
        .withColumns({f"{fault}_evidence": F.lit(0.0) for fault in model.classifiers})
        .schema
    )
    with_evidence = materialize(
        texts.mapInArrow(partial(_compute_log_likelihood_ratios, model), schema)
    )

    def fault_probability(fault: str, prior: Column) -> Column:
        return (
            _posterior(f"{fault}_evidence", prior)
            if model.classifiers[fault]
            else F.lit(0.0)
        )

    base_rates = {
        fault: F.lit(fitted[1] if fitted else 0.0)
        for fault, fitted in model.classifiers.items()
    }
    text_probabilities = {
        f"{fault}_prior": fault_probability(fault, rate)
        for fault, rate in base_rates.items()
    }
    posteriors = {
        f"{fault}_probability": fault_probability(fault, F.col(f"{fault}_prior"))
        for fault in model.classifiers
    }
    scored = with_site_priors(
        with_evidence, level_names, text_probabilities
    ).withColumns(posteriors)
    return scored.withColumn("keep", F.array_max(F.array(*posteriors)) <= 0.5)


def _fit_fault_classifier(
    table: pa.Table, flag: str, num_features: int
) -> tuple[LinearModel, float] | None:
    table = table.filter(table[flag].to_numpy() >= 0)
    labels = table[flag].to_numpy()
    if labels.all() or not labels.any():
        return None
    examples = Examples.of(
        np.array(table["style"].to_pylist()), table["markers"].to_pylist()
    )
    return fit(
        examples, labels, classes=2, features=num_features, l1=0.3, l2=0.01
    ), float(labels.mean())


def _select_markers(sample: DataFrame, flags: list[str]) -> np.ndarray:
    """Select the words and stems that co-occur with a fault far more often than expected by chance."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            terms, offsets = distinct_per_row(
                *_hash_terms(split_words(batch["text"], SPLIT_ON_PUNCTUATION))
            )
            distinct, inverse = np.unique(terms, return_inverse=True)
            counts = {"term": distinct.view(np.int64)}
            for flag in flags:
                labels = np.repeat(batch[flag].to_numpy(), np.diff(offsets))
                for name, mask in (
                    (f"{flag}_seen", labels >= 0),
                    (f"{flag}_faulty", labels > 0),
                ):
                    counts[name] = np.bincount(inverse[mask], minlength=len(distinct))
            yield pa.record_batch(counts)

    columns = [f"{flag}_{suffix}" for flag in flags for suffix in ("seen", "faulty")]
    terms = sample.mapInArrow(
        count_terms, ", ".join(f"{name} bigint" for name in ("term", *columns))
    )
    terms = terms.groupBy("term").agg(*[F.sum(name).alias(name) for name in columns])
    meets_precision = {
        flag: F.expr(f"{flag}_faulty >= greatest({_MARKER_PRECISION} * {flag}_seen, 2)")
        for flag in flags
    }
    terms = materialize(
        terms.filter(F.array_contains(F.array(*meets_precision.values()), True))
    )
    base_rates = sample.agg(
        *[F.avg(F.nullif(flag, F.lit(-1))) for flag in flags]
    ).first()
    markers = set()
    for flag, rate in zip(flags, base_rates):
        if rate and rate < 1:
            positives, total = F.col(f"{flag}_faulty"), F.col(f"{flag}_seen")
            outcomes = (positives, rate), (total - positives, 1 - rate)
            llr = sum(
                F.zeroifnull(n * F.log(F.try_divide(n, total * p))) for n, p in outcomes
            )
            significant_terms = terms.filter(
                meets_precision[flag]
                & (positives > rate * total)
                & (llr >= _MARKER_EVIDENCE)
            )
            markers.update(
                row.term
                for row in significant_terms.orderBy(-llr, "term")
                .limit(MARKERS_PER_FAULT)
                .collect()
            )
    return np.sort(np.array(list(markers), np.int64).view(np.uint64))


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of word and stem hashes. Stems generalize to suffixes not seen in training."""
    tail_starts = np.minimum(words.starts + 8, words.ends)
    lengths = words.ends - words.starts
    head, tail = (
        read_uint64_at(words.folded, positions, words.ends - positions)
        for positions in (words.starts, tail_starts)
    )
    terms = np.repeat(words.hashes[:, None], 1 + len(_STEM_BYTES), axis=1)
    for column, size in enumerate(_STEM_BYTES, 1):
        longer_words = np.flatnonzero(lengths > size)
        mask = (1 << 8 * size) - 1
        terms[longer_words, column] = mix64(
            mix64(head[longer_words] & mask % 2**64) ^ tail[longer_words] & mask >> 64
        )
    return terms.ravel(), terms.shape[1] * words.bounds


def _style_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute each text's intercept, length, and character and word class ratios, smoothed for short texts."""
    data, offsets = from_binary(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    positions = np.flatnonzero(char_classes != 0)
    bins = (
        parent_indices(np.searchsorted(positions, offsets)) * len(_CHAR_CLASSES)
        + char_classes[positions]
        - 1
    )
    char_counts = np.bincount(bins, minlength=len(texts) * len(_CHAR_CLASSES)).reshape(
        len(texts), -1
    )

    rows = parent_indices(words.bounds)
    lengths = words.ends - words.starts
    word_counts = np.diff(words.bounds)
    trigrams = shingle_hashes(words.hashes, words.bounds, 3)
    repeated_trigrams = np.diff(trigrams[1]) - np.diff(distinct_per_row(*trigrams)[1])
    repeats_previous = ~changes(words.hashes) & ~changes(rows)
    word_class_counts = [
        np.bincount(rows[mask], minlength=len(texts))
        for mask in (repeats_previous, lengths <= 3, lengths >= 15)
    ]
    ratios = np.column_stack(
        [
            char_counts / (np.diff(offsets)[:, None] + 100),
            np.column_stack([repeated_trigrams, *word_class_counts])
            / (word_counts[:, None] + 20),
        ]
    )
    return np.column_stack(
        [np.ones(len(texts)), np.log1p(word_counts) / 10, 4 * ratios, np.sqrt(ratios)]
    )


def _build_examples(texts: pa.Array, markers: np.ndarray) -> Examples:
    words = split_words(texts, SPLIT_ON_PUNCTUATION)
    terms, offsets = _hash_terms(words)
    # Prefilter on the leading hash bits to reject nearly all terms before the binary search.
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[markers >> (64 - _FILTER_BITS)] = True
    positions = np.flatnonzero(
        prefix_filter[(terms >> (64 - _FILTER_BITS)).view(np.int64)]
    )
    columns, offsets = distinct_per_row(
        find_sorted_indices(markers, terms[positions]),
        np.searchsorted(positions, offsets),
    )
    return Examples(
        _style_features(texts, words),
        parent_indices(offsets)[columns >= 0],
        columns[columns >= 0],
    )


def _extract_features(
    markers: np.ndarray, flags: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        style, rows, columns = _build_examples(batch["text"], markers)
        marker_indices = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(batch) + 1)), columns
        )
        features = {
            "text_hash": batch["text_hash"],
            "style": pa.array(list(style)),
            "markers": marker_indices,
        }
        yield pa.record_batch(features | {flag: batch[flag] for flag in flags})


def _compute_log_likelihood_ratios(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        examples = _build_examples(batch["text"], model.markers)
        scored = batch.drop_columns("text")
        for fault, fitted in model.classifiers.items():
            llr = np.zeros(len(batch))
            if fitted:
                (negative_logits, positive_logits), base_rate = (
                    fitted[0].logits(examples),
                    fitted[1],
                )
                llr = (
                    positive_logits
                    - negative_logits
                    - math.log(base_rate / (1 - base_rate))
                )
            scored = scored.append_column(f"{fault}_evidence", pa.array(llr))
        yield scored
