"""Tests for each corpus pipeline stage, using targeted synthetic documents and edge-case rows."""

import random

import pytest

import corpus_pipeline
from palimpsest.sources.workspace import stage
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed, n_words=120, letters="abcdef"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=6)) for _ in range(n_words))


@pytest.fixture
def folder(spark, tmp_path):
    # Synthetic benchmark data.
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("item", 12))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    texts = {
        1: generate_text(1) + "\n\n  odd spacing ",
        2: generate_text(2, letters="uvwxyz"),
        None: generate_text(3),
        4: generate_text(4, 50_000),
        10: None,
        11: "",
        12: "1 2 3 !",
        20: generate_text(1) + " near copy",
        30: f"{generate_text(30)}\n{generate_text(1, 60)}\n{generate_text(31)}",
        31: generate_text(4, 70),
        40: f"{generate_text(40)} {generate_text('item', 12).upper()}",
    }
    rows = [
        (i, text, {2: "u", 4: None}.get(i, "a"), None if i == 1 else "s", -1)
        for i, text in texts.items()
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:1], SCHEMA)
    ).drop("nothing")
    expected_ids = [1, *texts]
    expected_dtypes = docs.dtypes
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, ([10, 11, 12], [1, 20], [31], [40])
    ):
        docs = stage(transform(spark, docs, folder))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            expected_ids, key=str
        )

    texts[30] = f"{generate_text(30)}\n{generate_text(31)}"
    for row in docs.collect():
        assert (row.text, row.n_chars) == (
            texts[row.doc_id],
            len(row.text) if row.doc_id == 30 else -1,
        )
        assert row.score == row.n_words == row.block == "theirs"
    blocks = corpus_pipeline.mix_sources(spark, docs, folder).collect()
    assert sum(block.n_words for block in blocks) == 1.5 * sum(
        len(texts[doc_id].split()) for doc_id in expected_ids
    )
    assert {doc_id for block in blocks for doc_id in block.doc_ids} == set(expected_ids)


def test_handles_empty_input(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_keeps_texts_with_letters_when_all_language_labels_are_null(spark, folder):
    docs = spark.createDataFrame(
        [
            (i, text, None, "s", 0)
            for i, text in enumerate([generate_text(1), None, "1 2 !"])
        ],
        SCHEMA,
    )
    assert corpus_pipeline.keep_identified_languages(
        spark, docs, folder
    ).collect() == docs.take(1)


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, monkeypatch, capsys
):
    stage_calls = []

    def drop_one(spark, docs, folder):
        stage_calls.append("drop_one")
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, folder):
        stage_calls.append("fail_once")
        return (
            docs.filter("raise_error('stopped') is null")
            if len(stage_calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_one), ("second", fail_once)]
    )
    spark.range(3).toDF("doc_id").write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, folder, f"{folder}/output")
    corpus_pipeline.main([folder, f"{folder}/output"])
    assert stage_calls == ["drop_one", "fail_once", "fail_once"]
    assert [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["first", "2"],
        ["second", "2"],
    ]
