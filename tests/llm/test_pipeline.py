from collections import Counter

import pytest

import corpus_pipeline
from hazeline.llm.corpus import read_documents, read_table
from hazeline.runtime import materialize
from tests.llm.texts import documents, with_conflicting_columns

JUNK, ORIGINAL, COPY, NEAR_COPY, LEAK, CLEAN = range(10_000, 10_006)


def collect_outputs(spark, docs, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, data_dir))
    return outputs


def test_stage_outputs_with_edge_case_rows(
    spark, sample_dir, awkward, writer, without_broadcasts
):
    sample = read_documents(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels")
    clean_df = (
        sample.join(labels.filter("quality = 1 AND toxic = 0"), "doc_id")
        .filter("lang = 'en'")
        .orderBy("doc_id")
    )
    words = " ".join(row.text for row in clean_df.limit(40).collect()).split(" ")
    original, leak_prefix, clean = (
        " ".join(writer.choices(words, k=400)) for _ in range(3)
    )
    item = read_table(spark, sample_dir, "benchmark").orderBy("item_id").first().text
    injected_rows = [
        (JUNK, "buy$$$ now### " * 200),
        (ORIGINAL, original),
        (COPY, original),
        (NEAR_COPY, writer.edited(original, 4)),
        (LEAK, f"{leak_prefix} {writer.edited(item, 1)}"),
        (CLEAN, clean),
    ]
    docs = with_conflicting_columns(sample.union(documents(spark, injected_rows)))
    docs = docs.union(awkward.withColumn("doc_id", awkward.doc_id + 20_000))
    outputs = collect_outputs(spark, docs, sample_dir)
    ids = {
        name: Counter(row.doc_id for row in df.select("doc_id").collect())
        for name, df in outputs.items()
    }

    def get_retained_ids(stage):
        return [doc_id for doc_id, _ in injected_rows if doc_id in ids[stage]]

    assert get_retained_ids("quality") == [ORIGINAL, COPY, NEAR_COPY, LEAK, CLEAN]
    assert get_retained_ids("near_duplicates") == [ORIGINAL, LEAK, CLEAN]
    assert get_retained_ids("decontamination") == [ORIGINAL, CLEAN]
    assert (
        ids["mixing"].keys() < ids["decontamination"].keys()
        and max(ids["mixing"].values()) > 1
    )
    assert ids["token_shards"] == ids["mixing"]
    assert all(df.columns == docs.columns for df in list(outputs.values())[:-1])


@pytest.mark.parametrize("texts", [[], ["one document without labels"]])
def test_empty_tables(spark, sample_dir, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "tokens")
    ).count() == len(texts)
    assert (tmp_path / "tokens" / "shards").is_dir()
