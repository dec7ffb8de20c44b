"""Queries that run the corpus operators over the full tables in a data directory, using production settings.

Output files are written to a scratch directory that exists for the lifetime of the application. To keep them, call
the operator directly with your own output directory.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import (
    decontamination,
    jaccard,
    language_model,
    licences,
    mixing,
    passages,
    quality,
    sharding,
    token_shards,
)
from hazeline.llm.corpus import read_documents, read_table, text_or_empty
from hazeline.runtime import create_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
# Documents have no URL, so source and language serve as proxies for the host and path.
SITE_LEVELS = ("source", "lang")
NEAR_DUPLICATE_SIMILARITY = jaccard.Similarity(shingle_words=3, percent=90)
FOLDS, HELD_OUT_FOLD = 5, 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains an exact or fuzzy match for a passage in the ``benchmark`` table."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        read_documents(spark, data_dir), benchmark
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in the token shards of the full corpus."""
    return tokenise(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passages of 50 or more words that appear in an earlier document."""
    return passages.remove_duplicate_passages(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document for a corpus-sized mix, upsampling each source at most 3x."""
    plan = mixing.plan_mix(
        read_documents(spark, data_dir), mixing.cyclic_weights(*SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 shards of equal byte size, clustered by source, language and length, and read back document locations.

    ``grown_shard`` is null: shard boundaries depend on the data, so adding a shard may move any row.
    """
    output_dir = f"{create_scratch_dir(spark, 'shards')}/documents"
    return sharding.write_shards(
        read_documents(spark, data_dir), output_dir, SHARD_DIMENSIONS, SHARDS
    ).select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence family that each document declares."""
    return licences.scan_licences(read_documents(spark, data_dir))


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents that share 90% of their three-word shingles."""
    return jaccard.near_duplicate_groups(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being junk or toxic, and whether to keep it."""
    docs = read_documents(spark, data_dir)
    return quality.score_quality(docs, train_quality_model(docs, data_dir), SITE_LEVELS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and unigram baseline fit on 80% of the corpus.

    The CRC-32 of a document's id determines whether it is ``held_out``. Documents with a null id are never held out.
    """
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = language_model.train_model(
        docs.filter(~held_out), create_scratch_dir(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train junk and toxicity classifiers on the ``docs`` that appear in the data directory's ``labels`` table."""
    faults = {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    return quality.train_classifier(
        docs, read_table(docs.sparkSession, data_dir, "labels"), faults
    )


def tokenise(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, and read back each document's ``start``, ``n_tokens`` and the CRC-32 of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = output_dir or create_scratch_dir(docs.sparkSession, "tokens")
    shards = token_shards.write_token_shards(
        docs, output_dir, tokenizer_path, END_ID, word_by_word=True
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
