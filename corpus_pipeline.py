"""Corpus pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns rows of ``docs`` with the schema unchanged, regardless of
column names. Null text is treated as empty, rows with null or duplicate ids are evaluated by their text, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hazeline.llm import decontamination, jaccard, mixing, quality, queries
from hazeline.llm.corpus import read_documents, read_table, limit_arrow_batch_size
from hazeline.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be low quality or toxic. Keep all rows if there are no training labels."""
    with limit_arrow_batch_size(spark):
        return quality.drop_low_quality(
            docs, queries.train_quality_model(docs, sf_dir), queries.SITE_LEVELS
        )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, using 80% Jaccard similarity on five-word shingles.

    Rows with no words are always kept.
    """
    with limit_arrow_batch_size(spark):
        return jaccard.drop_near_duplicates(
            docs, jaccard.Similarity(shingle_words=5, percent=80)
        )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Keep all rows if the benchmark is empty."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source (including null) to its target weight, preserving row ids."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(*queries.SOURCE_WEIGHTS))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards and return each row's location, length and checksum."""
    return queries.tokenise(docs, folder)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_shards", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing shards to ``folder`` (default: a scratch directory).

    Each stage's output is materialized as Parquet, so losing an executor recomputes at most the current stage.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, folder)
