"""Licence detection with a trained paragraph classifier.

A sparse logistic regression on unigrams and bigrams predicts each paragraph's licence family, or ``unknown``. Its
probabilities and the ``unknown`` class bias are calibrated on held-out examples. A prediction is confirmed if the
paragraph also contains most of the bigrams of one of that family's notices.

Notices are often line-wrapped, so each line is classified alone, with the next line, with the next two, and so on,
until the text after the first line break is twice the length of the longest notice. Detection is therefore
independent of line width.

Tokenisation, classification and matching use only built-in Spark functions. Only the indices of a paragraph's
in-vocabulary n-grams are shuffled. Paragraphs without any are skipped, as they cannot be classified or confirmed.

Texts of any length are scanned in full, extra columns are ignored, and empty input produces empty output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.llm import licence_notices
from hazeline.llm.corpus import (
    DOCUMENT_KEY,
    nested_literal,
    literal_table,
    document_key,
    text_or_empty,
)
from hazeline.llm.logistic import Examples, fit, softmax
from hazeline.llm.words import alphanumeric_words
from hazeline.operators.joins import lookup
from hazeline.runtime import materialize, with_columns_evaluated_once

UNKNOWN = "unknown"
MAX_BACKGROUND_ROWS = 2_000
MIN_SIMILARITY = 0.7
_EXAMPLES_PER_FAMILY = 120
_HELD_OUT_EVERY = 4
# "All rights reserved" has two bigrams and also appears at the top of many open-source licences.
_BOILERPLATE_BIGRAMS = 2


@dataclass(frozen=True)
class _NoticeVocabulary:
    """N-gram vocabulary, with each notice and hard negative (``decoys``) encoded as indices into ``grams``."""

    grams: Sequence[str]
    notices: Mapping[str, Sequence[Sequence[int]]]
    decoys: Sequence[Sequence[int]]
    most_words: int

    def cue_words(self) -> list[str]:
        words = (ngram for ngram in self.grams if " " not in ngram)
        return [
            word
            for word in words
            if word not in licence_notices.COMMON_WORDS and not word.isdigit()
        ]

    def word_pairs(self) -> list[list[list[int]]]:
        """Return the bigram indices per family and notice, falling back to the unigram for one-word notices."""
        families = self.notices.values()
        return [
            [
                [i for i in notice if " " in self.grams[i]] or list(notice)
                for notice in family
            ]
            for family in families
        ]


def classify_paragraphs(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    separator: str = r"\n",
    max_background_rows: int = MAX_BACKGROUND_ROWS,
) -> DataFrame:
    """Return the paragraphs classified as licence notices.

    The output has ``doc_id``, ``text_hash``, ``paragraph`` (zero-based, after splitting on the ``separator`` regex),
    ``family``, its ``probability``, ``likeness`` (similarity to the family's closest notice) and ``confirmed``
    (whether that similarity meets the threshold). ``word_pairs`` counts the bigrams shared with that notice. A notice
    that spans separators is reported only if confirmed, at its first paragraph.

    The classifier is trained on augmented copies of ``notices``, which default to those of common public licences.
    The ``unknown`` class is trained on hard negatives and up to ``max_background_rows`` paragraphs of ``docs`` that
    resemble no notice. Duplicate rows are reported once, and null or empty texts produce no matches.
    """
    vocabulary = _build_vocabulary(
        docs.sparkSession, notices or licence_notices.templates()
    )
    paragraphs = materialize(_paragraph_features(docs, vocabulary, separator))
    bigrams = nested_literal(vocabulary.word_pairs(), "array<array<array<int>>>")
    is_single_paragraph = F.col("paragraph") == F.col("last")
    background = paragraphs.filter(is_single_paragraph).select("features").distinct()
    background = background.filter(
        _best_notice_match(F.flatten(bigrams))["likeness"] < MIN_SIMILARITY / 2
    )
    background = background.orderBy(F.xxhash64("features")).limit(max_background_rows)
    intercepts, weights = _train(
        vocabulary, [row.features for row in background.collect()]
    )

    weight_matrix = nested_literal(weights.round(5).tolist(), "array<array<double>>")
    logits = F.aggregate(
        "features",
        nested_literal(intercepts.tolist(), "array<double>"),
        lambda acc, feature: F.zip_with(
            acc, F.get(weight_matrix, feature), lambda a, b: a + b
        ),
    )
    scored = with_columns_evaluated_once(paragraphs, logits=logits).withColumn(
        "best", F.array_max("logits")
    )
    # The first class is "unknown", which maps to family index -1.
    predictions = scored.withColumn(
        "number", (F.array_position("logits", F.col("best")) - 2).cast("int")
    )
    exp_sum = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - F.col("best"))
    )
    classified = predictions.filter(F.col("number") >= 0).select(
        *DOCUMENT_KEY,
        "paragraph",
        "last",
        F.get(F.lit(list(vocabulary.notices)), "number").alias("family"),
        (1 / exp_sum).alias("probability"),
        F.inline(F.array(_best_notice_match(F.get(bigrams, "number")))),
    )
    matches = classified.withColumn("confirmed", F.col("likeness") >= MIN_SIMILARITY)
    return materialize(
        _keep_minimal_spans(
            matches.filter(is_single_paragraph | F.col("confirmed"))
        ).drop("last")
    )


def scan_licences(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    separator: str = r"\n",
) -> DataFrame:
    """Return ``doc_id``, ``licence``, ``probability``, ``likeness``, ``paragraph`` and ``families`` for every row.

    Only confirmed matches from :func:`classify_paragraphs` count. The most similar match determines the licence, with
    ties broken by earliest paragraph, except that boilerplate such as "All rights reserved" ranks below any longer
    notice. Without a match, the licence is ``unknown``, the match details are null and ``families`` is empty. Rows
    with null or duplicate ids are scanned like any other.
    """
    detail_columns = "probability", "likeness", "paragraph"
    rank = F.struct(
        F.col("word_pairs") > _BOILERPLATE_BIGRAMS,
        "likeness",
        -F.col("paragraph"),
        "word_pairs",
        "family",
    )
    best_match = F.max_by(F.struct("family", *detail_columns), rank)
    confirmed = (
        classify_paragraphs(docs, notices, separator)
        .filter("confirmed")
        .groupBy(DOCUMENT_KEY)
    )
    matches = confirmed.agg(
        best_match.alias("best"),
        F.sort_array(F.collect_set("family")).alias("families"),
    )
    return lookup(docs.select(document_key()), matches, DOCUMENT_KEY).select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence"),
        *[F.col("best")[name].alias(name) for name in detail_columns],
        F.coalesce("families", F.array()).alias("families"),
    )


def _grams(words_col: str) -> Column:
    bigrams = F.zip_with(
        words_col,
        F.slice(words_col, 2, F.size(words_col)),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.concat(words_col, F.array_compact(bigrams))


def _normalise_words(text: Column) -> Column:
    return alphanumeric_words(F.regexp_replace(text, "(?i)licence", "license"))


def _build_vocabulary(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> _NoticeVocabulary:
    """Build the vocabulary, tokenising the notices with the same expressions as the documents."""
    labelled = {**notices, UNKNOWN: licence_notices.HARD_NEGATIVES}
    rows = [
        {"family": family, "text": text}
        for family, texts in labelled.items()
        for text in texts
    ]
    tokenised = literal_table(spark, rows, "family: string, text: string").withColumn(
        "words", _normalise_words(F.col("text"))
    )
    tokenised = (
        tokenised.filter(F.size("words") > 0)
        .select("family", _grams("words"), F.size("words"))
        .collect()
    )
    ngram_ids = {
        ngram: i
        for i, ngram in enumerate(
            sorted({ngram for _, ngrams, _ in tokenised for ngram in ngrams})
        )
    }
    encoded: dict[str, list[list[int]]] = {}
    for family, ngrams, _ in tokenised:
        encoded.setdefault(family, []).append(
            sorted({ngram_ids[ngram] for ngram in ngrams})
        )
    hard_negatives = encoded.pop(UNKNOWN)
    return _NoticeVocabulary(
        list(ngram_ids),
        encoded,
        hard_negatives,
        max(size for family, _, size in tokenised if family != UNKNOWN),
    )


def _candidate_line_spans(
    docs: DataFrame, vocabulary: _NoticeVocabulary, separator: str
) -> DataFrame:
    """Return the ``words`` of each span of lines, from ``paragraph`` to ``last``, that could contain a notice."""
    cue_words = vocabulary.cue_words()
    window_size = 2 * vocabulary.most_words
    unigrams = [ngram for ngram in vocabulary.grams if " " not in ngram]

    def has_cue_word(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(cue_words))

    def make_counts(line_count: Column, word_count: Column) -> Column:
        return F.struct(line_count.alias("lines"), word_count.alias("words"))

    def update_counts(acc: Column, size: Column) -> Column:
        return F.when(
            acc["words"] < window_size,
            make_counts(acc["lines"] + 1, acc["words"] + size),
        ).otherwise(acc)

    def get_longest_span(line: Column, index: Column) -> Column:
        # A notice may begin with a few common words at the end of a line.
        can_start_notice = F.element_at(line["words"], -1).isin(
            unigrams
        ) | has_cue_word(line["words"])
        num_following = F.aggregate(
            F.slice("sizes", index + 2, window_size),
            make_counts(F.lit(0), F.lit(0)),
            update_counts,
        )["lines"]
        return F.when(can_start_notice, F.slice("lines", index + 1, num_following + 1))

    def tokenise_line(line: Column, index: Column) -> Column:
        return F.struct(index.alias("number"), _normalise_words(line).alias("words"))

    lines = F.filter(
        F.transform(F.split(text_or_empty(), separator), tokenise_line),
        lambda line: F.size(line["words"]) > 0,
    )
    tokenised = with_columns_evaluated_once(
        docs.select(*document_key(), "text"), lines=lines
    ).drop("text")
    tokenised = with_columns_evaluated_once(
        tokenised, sizes=F.transform("lines", lambda line: F.size(line["words"]))
    )
    longest_spans = tokenised.select(
        *DOCUMENT_KEY, F.explode(F.transform("lines", get_longest_span)).alias("run")
    )
    spans = longest_spans.filter(F.isnotnull("run")).withColumn(
        "breaks", F.explode(F.sequence(F.lit(0), F.size("run") - 1))
    )
    first = F.get("run", 0)
    last = F.get("run", "breaks")
    suffix_size = F.least(F.size(first["words"]), F.lit(window_size))
    following_words = F.slice(
        F.flatten(F.slice("run", 2, F.col("breaks"))["words"]), 1, window_size
    )
    words = F.when(
        F.col("breaks") > 0,
        F.concat(F.slice(first["words"], -suffix_size, suffix_size), following_words),
    ).otherwise(first["words"])
    spans = with_columns_evaluated_once(
        spans, paragraph=first["number"], last=last["number"], words=words
    )
    return spans.drop("run", "breaks").filter(has_cue_word(F.col("words")))


def _paragraph_features(
    docs: DataFrame, vocabulary: _NoticeVocabulary, separator: str
) -> DataFrame:
    candidates = _candidate_line_spans(docs, vocabulary, separator)
    vocab_df = docs.sparkSession.range(1, numPartitions=1)
    vocab_df = vocab_df.select(
        F.posexplode(nested_literal(vocabulary.grams, "array<string>")).alias(
            "feature", "gram"
        )
    )
    matched_ngrams = candidates.withColumn("gram", F.explode(_grams("words"))).join(
        F.broadcast(vocab_df), "gram"
    )
    features = F.sort_array(F.collect_set("feature")).alias("features")
    return matched_ngrams.groupBy(*DOCUMENT_KEY, "paragraph", "last").agg(features)


def _best_notice_match(notices: Column) -> Column:
    """Return the highest fraction of any notice's bigrams found in a paragraph (``likeness``), and their count."""

    def score_overlap(bigrams: Column) -> Column:
        count = F.size(F.array_intersect(bigrams, "features"))
        return F.struct(
            (count / F.size(bigrams)).alias("likeness"), count.alias("word_pairs")
        )

    return F.array_max(F.transform(notices, score_overlap))


def _keep_minimal_spans(matches: DataFrame) -> DataFrame:
    """Drop a span if a shorter one with the same start or end matches the same family at least as well."""
    score = F.struct("likeness", "word_pairs")
    improves_score = F.lit(True)
    for endpoint, shortest_first in (
        ("paragraph", F.asc("last")),
        ("last", F.desc("paragraph")),
    ):
        window = Window.partitionBy(*DOCUMENT_KEY, "family", endpoint).orderBy(
            shortest_first
        )
        best_shorter_score = F.max(score).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        improves_score &= best_shorter_score.isNull() | (score > best_shorter_score)
    return (
        matches.withColumn("is_closer", improves_score)
        .filter("is_closer")
        .drop("is_closer")
    )


def _train(
    vocabulary: _NoticeVocabulary, background: list[list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Train the classifier and return its calibrated class intercepts and n-gram weights."""
    rng = np.random.default_rng(0)
    cue_words = set(vocabulary.cue_words())
    feature_words = [set(ngram.split()) for ngram in vocabulary.grams]
    cue_features = {i for i, words in enumerate(feature_words) if words & cue_words}
    cue_word_ids = [i for i, ngram in enumerate(vocabulary.grams) if ngram in cue_words]

    def augment(features: Sequence[int]) -> list[int]:
        """Apply word dropout and add random cue words to simulate the text around a notice."""
        words = sorted(set().union(*(feature_words[feature] for feature in features)))
        dropped_words = {word for word in words if rng.random() < 0.05}
        noise_features = rng.choice(cue_word_ids, rng.integers(4)).tolist()
        return [
            *(
                feature
                for feature in features
                if not feature_words[feature] & dropped_words
            ),
            *noise_features,
        ]

    def oversample(
        originals: Sequence[Sequence[int]], min_count: int
    ) -> list[list[int]]:
        return [
            augment(originals[i % len(originals)])
            for i in range(max(min_count, 8 * len(originals)))
        ]

    negatives = [
        *oversample(vocabulary.decoys, 3 * _EXAMPLES_PER_FAMILY),
        *oversample([[]], 3 * _EXAMPLES_PER_FAMILY),
        *background,
    ]
    classes = [
        negatives,
        *(
            oversample(notices, _EXAMPLES_PER_FAMILY)
            for notices in vocabulary.notices.values()
        ),
    ]
    rows = [
        (label, sorted(cue_features.intersection(example)))
        for label, examples in enumerate(classes)
        for example in examples
    ]
    held_out = rng.integers(_HELD_OUT_EVERY, size=len(rows)) == 0

    def select_examples(mask: np.ndarray) -> tuple[Examples, np.ndarray]:
        labels, features = zip(*(rows[i] for i in np.flatnonzero(mask)))
        return Examples.of(np.ones((len(labels), 1)), features), np.array(labels)

    model = fit(
        *select_examples(~held_out),
        classes=len(classes),
        features=len(vocabulary.grams),
        l1=0.05,
        l2=0.1,
    )
    examples, labels = select_examples(held_out)
    scale, offsets = calibrate(model.logits(examples), labels)
    return scale * model.dense[:, 0] + offsets, scale * model.sparse.T


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and class 0 offset that minimise log loss on the held-out ``labels``."""
    is_first_class = np.arange(len(logits)) == 0

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = softmax(
            params[0] * logits + params[1] * is_first_class[:, None]
        )
        return -np.log(probabilities[labels, np.arange(len(labels))] + 1e-12).mean()

    scale, offset = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 25)), key=log_loss
    )
    return scale, offset * is_first_class
