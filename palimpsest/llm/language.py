"""Language identification for monolingual and code-switched text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.arrays import segment_ids, runs, to_struct_list_array
from palimpsest.llm.crf import LanguageModel, train
from palimpsest.llm.frames import with_fields
from palimpsest.llm.text import NON_PUNCTUATION_TABLE, Texts

UNDETERMINED = "und"

MAX_LANGUAGES = 512

# Limits the size of the posterior matrix a task holds in memory, measured as text bytes times languages.
_SLICE_SIZE = 3 << 20

_SAMPLE_HASH_RANGE = 1 << 52
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"


def has_letter() -> Column:
    """Check whether ``text`` contains a letter, which is required to identify its language."""
    return F.col("text").rlike(r"\p{L}")


def fit_language_model(
    labelled_docs: DataFrame, sample_docs: int = 1200, sample_chars: int = 800
) -> LanguageModel:
    """Train a language identification model on ``doc_id, text, lang`` rows. Ids are only used for sampling.

    Training uses a stratified sample of at most ``sample_docs`` rows, balanced across languages, and at most
    ``sample_chars`` characters from a pseudorandom offset in each. Rows with a null ``lang`` or no letters are skipped.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages, and returns an empty model if there are none.
    """
    sample_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SAMPLE_HASH_RANGE))
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & has_letter())
    valid_docs = valid_docs.select("lang", "text", sample_hash.alias("draw"))
    language_stats = valid_docs.groupBy("lang").agg(
        F.count("*").alias("size"), F.min("draw").alias("lowest")
    )
    languages = language_stats.limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > min(MAX_LANGUAGES, sample_docs):
        raise ValueError(
            f"can't learn more than {min(MAX_LANGUAGES, sample_docs)} languages"
        )
    if not languages:
        return train([], [])

    def get_language_stat(field: str) -> Column:
        return F.create_map(
            *(F.lit(value) for row in languages for value in (row.lang, row[field]))
        )[F.col("lang")]

    # Scaling the hash by the language's row count approximates a per-language rank, so the lowest ranks are balanced.
    rank = (
        (F.col("draw") - get_language_stat("lowest"))
        / _SAMPLE_HASH_RANGE
        * get_language_stat("size")
    )
    start = 1 + F.col("draw") % F.greatest(
        F.length("text") - sample_chars + 1, F.lit(1)
    )
    excerpt = F.make_valid_utf8(F.substring("text", start.cast("int"), sample_chars))
    ranked = valid_docs.select(
        rank.alias("rank"), "lang", excerpt.alias("text")
    ).filter(F.col("rank") < sample_docs)
    sample = ranked.orderBy("rank", "lang", "text").limit(sample_docs).collect()
    return train([row.text for row in sample], [row.lang for row in sample])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in ``text``. No other column is read.

    Adds ``lang_pred`` (the language with the highest expected word count), ``score`` (its share of the words)
    and ``lang_spans`` (single-language spans as code point offsets), replacing columns with the same names.
    Ties go to the language that sorts first. Texts that are null or have no letters get ``und`` with a score
    of 0, as do all texts if the model has no languages. Texts are never truncated, duplicate rows get the
    same result, and empty input produces empty output.
    """
    valid_text = F.when(has_letter() & F.lit(bool(model.languages)), F.col("text"))
    return with_fields(
        docs, partial(_identify_batch, model), _RESULT_SCHEMA, valid_text
    )


def _identify_batch(model: LanguageModel, column: pa.Array) -> pa.StructArray:
    chunks = Texts.of(column).slices(_SLICE_SIZE // max(len(model.languages), 4))
    return pa.concat_arrays([_identify(model, chunk) for chunk in chunks])


def _identify(model: LanguageModel, texts: Texts) -> pa.StructArray:
    words = texts.words(NON_PUNCTUATION_TABLE)
    languages = pa.array([*model.languages, UNDETERMINED])
    posteriors = model.posteriors(words) if len(words) else np.zeros((1, 0))
    text_ids = segment_ids(words.counts)
    labels = posteriors.argmax(axis=0)
    shares = np.array(
        [np.bincount(text_ids, row, len(texts)) for row in posteriors]
    ) / np.maximum(words.counts, 1)

    run_starts, run_lengths = runs(text_ids, labels)
    spans = to_struct_list_array(
        np.bincount(text_ids[run_starts], minlength=len(texts)),
        start=texts.characters_before(words.starts[run_starts], text_ids[run_starts]),
        end=texts.characters_before(
            words.ends[run_starts + run_lengths - 1], text_ids[run_starts]
        ),
        lang=languages.take(labels[run_starts]),
    )
    shares = shares.round(4)
    predicted = pc.if_else(
        words.counts > 0, languages.take(shares.argmax(axis=0)), UNDETERMINED
    )
    return pa.StructArray.from_arrays(
        [predicted, shares.max(axis=0), spans], ["lang_pred", "score", "lang_spans"]
    )
