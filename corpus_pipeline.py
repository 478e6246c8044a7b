"""Build a training mix: language filtering, deduplication, passage removal, decontamination and source mixing.

Each stage takes the session, the previous stage's output and the input directory. All but the last preserve
the input schema. Handling of nulls, ties and duplicate rows follows the stage's underlying operator. Extra
columns pass through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.llm.contamination import find_contamination
from palimpsest.llm.jaccard import JaccardJoin
from palimpsest.llm.language import fit_language_model, has_letter, identify_languages
from palimpsest.llm.mixing import Mix
from palimpsest.llm.passages import remove_repeated_passages
from palimpsest.llm.queries import MIX_RECIPE, read_table
from palimpsest.session import build_session
from palimpsest.sources import files
from palimpsest.sources.workspace import new_scratch_path, stage

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where no language covers at least half the words, including null or letterless texts.

    The model is trained on rows labeled with ``lang``. If there are none, all texts containing a letter are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    identified = identify_languages(_alias_extra_columns(docs), model)
    return _restore_column_names(
        identified.filter(F.col("score") >= MIN_LANGUAGE_SHARE), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per group of exact or near duplicates. Texts with no words are all kept."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and drop documents that become empty.

    ``n_chars`` is recomputed for modified texts. Documents with no words removed are unchanged.
    """
    deduped = remove_repeated_passages(
        _alias_extra_columns(docs, "n_chars"), width=50
    ).filter("n_removed = 0 or n_removed < n_words")
    updates = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    for name in updates.keys() & docs.columns:
        deduped = deduped.withColumn(
            name, F.when(F.col("n_removed") > 0, updates[name]).otherwise(F.col(name))
        )
    return _restore_column_names(deduped, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    contamination = find_contamination(
        _alias_extra_columns(docs), read_table(spark, sf_dir, "benchmark"), width=10
    )
    return _restore_column_names(contamination.filter("n_hit = 0"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as word blocks keyed by shard and slot, each with its source document ids."""
    return Mix(docs, **MIX_RECIPE).blocks()


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result under ``output``.

    ``output`` defaults to a new path in the shared scratch directory. Rerunning with the same input and output
    resumes after the last completed stage. Partially written results are not cleaned up.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        completed_path = find_completed_stage_output(spark, output, name)
        docs = (
            spark.read.parquet(completed_path)
            if completed_path
            else stage(transform(spark, docs, sf_dir), f"{output}/{name}")
        )
    return docs


def find_completed_stage_output(
    spark: SparkSession, output: str, stage_name: str
) -> str | None:
    """Return the stage's Parquet directory that has a ``_SUCCESS`` marker, or None if there is none."""
    attempt_paths = (
        f"{output}/{stage_name}/{name}"
        for name in files.list_directory(spark, f"{output}/{stage_name}")
    )
    return next(
        (path for path in attempt_paths if files.exists(spark, f"{path}/_SUCCESS")),
        None,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    run(spark, options.input, options.output)
    for name, _ in STAGES:
        path = find_completed_stage_output(spark, options.output, name)
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _alias_extra_columns(docs: DataFrame, *preserve: str) -> DataFrame:
    """Give extra columns positional aliases to avoid collisions with an operator's output columns."""
    preserved_columns = ("doc_id", "text", *preserve)
    return docs.toDF(
        *(
            name if name in preserved_columns else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_column_names(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(rows.columns[: len(docs.columns)]).toDF(*docs.columns)


if __name__ == "__main__":
    main()
