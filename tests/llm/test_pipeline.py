"""Tests for the corpus pipeline, using synthetic cases derived from the sample documents."""

import pytest

import corpus_pipeline
from tallyward.sources.scratch import materialize
from tallyward.sources.tables import read_table
from tests.comparing import values
from tests.llm.texts import edge_case_rows, prose, make_documents_with_ids

ORIGINAL, COPY, REWRAPPED, QUOTING, LEAKING, JUNK = range(1, 7)


def test_each_stage_removes_expected_documents(spark, sample_dir):
    sample_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = sample_df.join(labels_df.filter("quality = 1"), "doc_id").filter(
        "lang = 'en' AND n_chars BETWEEN 2000 AND 6000"
    )
    # Reversing the word order preserves the vocabulary while avoiding n-gram overlap with other texts.
    first, second, third = (
        row.text.split()[::-1][20:-40]
        for row in high_quality_df.orderBy("doc_id").take(3)
    )
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    texts = {
        ORIGINAL: f"{' '.join(first[:30])}\n{' '.join(first[30:])}",
        COPY: f"{' '.join(first[:30])}\n{' '.join(first[30:])}",
        REWRAPPED: f"{' '.join(first[:90])}\n{' '.join(first[90:])}",
        QUOTING: f"{' '.join(first[:29])}\n{' '.join(second)}",
        LEAKING: " ".join([*third[:50], benchmark_text, *third[50:]]),
        JUNK: "$$$ ".join(third),
    }
    rows = [
        (doc_id, text, "en", "planted", len(text)) for doc_id, text in texts.items()
    ]
    docs_df = spark.createDataFrame(rows, sample_df.schema)
    ids_after_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == sample_df.dtypes
        ids_after_stage.append(set(values(docs_df, "doc_id", "text")))
    removed_ids = [
        before - after
        for before, after in zip([set(texts), *ids_after_stage], ids_after_stage)
    ]
    assert removed_ids == [{JUNK}, {COPY}, {REWRAPPED}, {LEAKING}]
    expected = {ORIGINAL: texts[ORIGINAL], QUOTING: " ".join(second)}
    assert values(docs_df, "doc_id", "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }


def test_detects_contamination_after_line_dedup_removes_middle_line(spark, sample_dir):
    benchmark_items = (
        row.text.split()
        for row in read_table(spark, sample_dir, "benchmark")
        .orderBy("item_id")
        .collect()
    )
    item = next(words for words in benchmark_items if 30 <= len(words) <= 40)
    # The text surrounding the benchmark item is synthetic.
    head = " ".join([prose(1), *item[:15]])
    middle = item[15]
    tail = " ".join([*item[16:], prose(2)])
    docs_df = make_documents_with_ids(
        spark,
        [(ORIGINAL, f"{prose(3)}\n{middle}"), (LEAKING, f"{head}\n{middle}\n{tail}")],
    )
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        texts_by_stage[name] = values(docs_df, "doc_id", "text")
    assert texts_by_stage["minhash_near_dedup"][LEAKING] == f"{head}\n{tail}"
    assert set(texts_by_stage["benchmark_decontamination"]) == {ORIGINAL}


def test_full_pipeline_packs_most_sample_documents(spark, sample_dir):
    segments_df = corpus_pipeline.run(spark, sample_dir)
    packed = segments_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(doc_tokens == length for _, doc_tokens, length in packed)
    assert 0.65 < len(packed) / read_table(spark, sample_dir, "documents").count() < 0.9


def test_cli_writes_padded_sequences_and_rejects_existing_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    arguments = ["--tables", sample_dir, "--output", str(tmp_path / "sequences")]
    corpus_pipeline.main(arguments)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments)
    sequences = spark.read.parquet(arguments[-1]).collect()
    assert sequences and all(len(row.ids) == 4 * row.tier for row in sequences)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage
):
    edge_cases_df = make_documents_with_ids(spark, edge_case_rows()).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    result_df = stage(spark, edge_cases_df, sample_dir)
    assert {row.doc_id for row in result_df.collect()} <= {
        doc_id for doc_id, _ in edge_case_rows()
    }
    assert name == "packing" or result_df.dtypes == edge_cases_df.dtypes
    assert stage(spark, edge_cases_df.limit(0), sample_dir).collect() == []
