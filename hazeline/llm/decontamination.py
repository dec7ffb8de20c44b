"""Benchmark decontamination with spaced seeds.

A document overlaps a benchmark item if, with the two laid side by side, at least 11 of some 13 consecutive words
agree. Contiguous n-grams would miss such a passage once a name or number is changed, so each position is hashed
through masks that ignore some words (Burkhardt and Kärkkäinen, "Better filtering with gapped q-grams", 2003).
Wherever the changed words fall, one mask steps over them, so no overlap is missed. An item too short for the
masks is hashed whole, and so is every run of as many words in the documents.

All of it is built-in functions. The corpus is scanned, hashed, joined and verified in one stage, and only verified
hits are shuffled.

Texts and items of any length are searched whole, and other columns play no part. No documents give no rows, and an
empty benchmark leaves all clean.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    text_or_empty,
    exclude_documents,
)
from hazeline.llm.words import alphanumeric_words
from hazeline.operators.joins import lookup
from hazeline.runtime import materialize, with_columns_evaluated_once

WORDS_PER_PASS = 500_000
_WORDS_PER_PIECE = 1_000
_LEAST_PIECES_PER_PASS = 8
_ALIGNMENT = [*DOCUMENT_KEY, "item", "item_id", "shift"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Masks (``1``: the word counts) that find every ``window`` of words with at most ``substitutions`` changed."""

    masks: tuple[str, ...] = ("101110111", "1110010111", "1101111001")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if (
            any(mask[0] + mask[-1] != "11" for mask in self.masks)
            or self.window + self.lead > 62
        ):
            raise ValueError(
                "masks must begin and end with 1, and the window must be shorter than 32 words"
            )
        placed = [
            {shift + place for place in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(places.isdisjoint(changed) for places in placed):
                raise ValueError(
                    f"the masks miss a passage whose words {changed} are changed"
                )

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """How many words before a hit its window can begin."""
        return self.window - self.shortest


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    words_per_pass: int = WORDS_PER_PASS,
) -> DataFrame:
    """One row for each document, item (``item_id``, ``text``) and alignment at which they overlap.

    Returns ``doc_id``, ``text_hash``, ``item_id``, the document's ``first_word`` and ``last_word`` that agree
    (from 0), and the item's ``first_item_word``. Case and punctuation are ignored. An item of up to 11 words must
    appear whole, however short it is. Items without words match nothing. Repeated rows on either side count once.

    The benchmark is broadcast in blocks that have seeds at no more than ``words_per_pass`` words, however long its
    items are. Each block takes one scan of the corpus.
    """
    seeds = seeds or SpacedSeeds()
    texts = _hash_and_pad_words(docs, document_key(), seeds, padding=0)
    blocks = benchmark_blocks(benchmark, seeds, words_per_pass)
    spans = _merge_spans(
        reduce(
            DataFrame.union,
            [
                materialize(_find_block_overlaps(texts, block, seeds))
                for block in blocks
            ],
        )
    )
    return spans.withColumn(
        "first_item_word", F.col("first_word") - F.col("shift")
    ).drop("item", "shift")


def benchmark_blocks(
    benchmark: DataFrame, seeds: SpacedSeeds, words_per_pass: int
) -> list[DataFrame]:
    """Cut the items into pieces, and share those out in blocks until none has more than ``words_per_pass`` ``places``.

    A piece has the ``places`` of its item at which seeds begin, from its ``offset`` on, and the ``tokens`` around them.
    """
    if words_per_pass < 1:
        raise ValueError("words_per_pass must be positive")
    step = min(_WORDS_PER_PIECE, math.ceil(words_per_pass / _LEAST_PIECES_PER_PASS))
    pieces = materialize(
        _hash_and_pad_words(
            benchmark.select("item_id", "text").distinct(),
            [F.col("item_id")],
            seeds,
            padding=1,
        )
        .withColumn("item", F.monotonically_increasing_id())
        .withColumn("places", F.greatest(F.col("words") - seeds.shortest + 1, F.lit(1)))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("places") - 1, F.lit(step)))
        )
        .withColumn("places", F.least(F.col("places") - F.col("offset"), F.lit(step)))
        .withColumn(
            "tokens",
            F.slice(
                "tokens",
                F.col("offset") + 1,
                F.col("places") - 1 + seeds.lead + seeds.window,
            ),
        )
    )
    passes = 1
    while True:
        block = F.pmod(F.xxhash64("item", "offset"), F.lit(passes))
        largest = (
            pieces.groupBy(block)
            .agg(F.sum("places").alias("places"))
            .agg(F.max("places"))
            .first()[0]
            or 0
        )
        if largest <= words_per_pass:
            return [pieces.filter(block == number) for number in range(passes)]
        passes = math.ceil(passes * largest / words_per_pass)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, whether it is ``contaminated``, by how many ``items``, and the words
    that its ``longest_overlap`` spans. Null ids and repeated rows are reported like any other; empty texts are clean.
    """
    found = find_overlaps(docs, benchmark, seeds).groupBy(DOCUMENT_KEY)
    longest = F.max(F.col("last_word") - F.col("first_word") + 1)
    found = found.agg(
        F.count_distinct(F.struct("item_id")).alias("items"),
        longest.alias("longest_overlap"),
    )
    return lookup(docs.select(document_key()), found, DOCUMENT_KEY).select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        *[F.zeroifnull(name).alias(name) for name in ("items", "longest_overlap")],
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """The rows of ``docs``, unchanged, that overlap no item."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, seeds))


def _mask_positions(mask: str) -> list[int]:
    return [place for place, sign in enumerate(mask) if sign == "1"]


def _hash_and_pad_words(
    rows: DataFrame, key: list[Column], seeds: SpacedSeeds, padding: int
) -> DataFrame:
    """Word hashes with ``padding`` at both ends. It differs between the two sides, so nothing agrees beyond an end."""
    margins = [
        F.array_repeat(F.lit(padding).cast("bigint"), count)
        for count in (seeds.lead, seeds.window)
    ]
    tokens = F.concat(
        margins[0],
        F.transform(alphanumeric_words(text_or_empty()), lambda word: F.xxhash64(word)),
        margins[1],
    )
    tokenised = with_columns_evaluated_once(
        rows.select(*key, "text"), tokens=tokens
    ).drop("text")
    return tokenised.withColumn(
        "words", F.size("tokens") - seeds.lead - seeds.window
    ).filter(F.col("words") > 0)


def _seed_hash(mask: str, seeds: SpacedSeeds) -> Column:
    """The hash of the words from ``place`` on that the mask counts."""
    words = [
        F.expr(f"get(tokens, place + {seeds.lead + at})")
        for at in _mask_positions(mask)
    ]
    return F.xxhash64(F.lit(sum(1 << at for at in _mask_positions(mask))), *words)


def _explode_seeds(tokenised: DataFrame, hashes: list[Column]) -> DataFrame:
    """One row per ``place`` and hash, which is its ``seed``."""
    places = tokenised.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("places") - 1))
    )
    return places.withColumn("seed", F.explode(F.array(*hashes))).drop("places")


def _find_block_overlaps(
    texts: DataFrame, pieces: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    words = F.col("words")
    spaced = [_seed_hash(mask, seeds) for mask in seeds.masks]
    lengths = sorted(
        row.words
        for row in pieces.filter(words < seeds.shortest)
        .select("words")
        .distinct()
        .collect()
    )
    whole = {length: _seed_hash("1" * length, seeds) for length in lengths}
    texts = texts.withColumn(
        "places", words - min(lengths, default=seeds.shortest) + 1
    ).filter(F.col("places") > 0)
    probes = _explode_seeds(texts.drop("words"), [*spaced, *whole.values()])
    fitting = [F.when(words >= seeds.shortest, seed) for seed in spaced]
    fitting += [F.when(words == length, seed) for length, seed in whole.items()]
    index = _explode_seeds(pieces, fitting).filter(F.isnotnull("seed"))
    index = index.select("seed", "item", "offset", F.col("place").alias("item_place"))
    pieces = pieces.withColumnRenamed("tokens", "item_tokens")
    hits = probes.join(F.broadcast(index), "seed").join(
        F.broadcast(pieces), ["item", "offset"]
    )
    # Cutting out the surroundings first keeps a long document from being copied for each of its hits.
    around = with_columns_evaluated_once(
        hits,
        ours=F.slice("tokens", F.col("place") + 1, seeds.lead + seeds.window),
        theirs=F.slice(
            "item_tokens", F.col("item_place") + 1, seeds.lead + seeds.window
        ),
    )
    agreeing = F.reverse(
        F.zip_with(
            "ours", "theirs", lambda ours, theirs: (ours == theirs).cast("bigint")
        )
    )
    compared = with_columns_evaluated_once(
        around,
        agreeing=F.aggregate(
            agreeing, F.lit(0).cast("bigint"), lambda bits, bit: 2 * bits + bit
        ),
    )
    needed = F.least(F.lit(seeds.window - seeds.substitutions), "words")
    windows = [
        F.col("agreeing").bitwiseAND(((1 << seeds.window) - 1) << shift)
        for shift in range(seeds.lead + 1)
    ]
    bits = reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.when(F.bit_count(w) >= needed, w).otherwise(0) for w in windows],
    )
    verified = with_columns_evaluated_once(compared, bits=bits).filter(
        F.col("bits") != 0
    )

    def word_of(bit: Column) -> Column:
        return F.col("place") - seeds.lead + F.length(F.bin(bit)) - 1

    found = {
        "shift": F.col("place") - F.col("offset") - F.col("item_place"),
        "first_word": word_of(F.col("bits").bitwiseAND(-F.col("bits"))),
        "last_word": word_of(F.col("bits")),
    }
    return _merge_spans(verified.withColumns(found))


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(_ALIGNMENT).agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")
    )
