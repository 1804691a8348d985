"""Language identification by logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    substring,
    xxhash64,
)

from ledger_risk.llm.batches import (
    ROW_BYTES,
    apply_to_text,
    broadcast,
    split_into_chunks,
)
from ledger_risk.llm.ftrl import FtrlConfig, fit_temperature, fit_weights, softmax
from ledger_risk.llm.text_arrays import (
    HASH_MULTIPLIER_32,
    to_code_points,
    find_run_starts,
)
from ledger_risk.operators.grouped import unique_column_name
from ledger_risk.sources.scratch import Workspace

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 3

# N-grams are hashed to this many bits, or fewer if the model would exceed `_MOST_WEIGHTS` weights.
_HASH_BITS, _MOST_WEIGHTS = 18, 1 << 22

# Limit the rows per chunk so that a row index and a feature hash can be packed into 32 bits.
_CHUNK_BYTES = ROW_BYTES << (30 - _HASH_BITS)

# One in this many sampled documents is held out for calibration.
_CALIBRATION_SHARE = 5

# Each sampled document is augmented with an excerpt of up to this many characters. Full documents
# alone are too easy for the model to learn to classify short texts or to calibrate its confidence.
_EXCERPT_CHARS = 64

_SPARSE_VECTOR_TYPE = pa.struct(
    {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def _count_ngrams(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text, their counts, and each text's start offset.

    Texts are lowercased and padded with spaces, so even an empty text has an n-gram.
    """
    lowercased = pc.utf8_lower(texts.fill_null("").cast(pa.string()))
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(" ", lowercased, " ", "")
    )
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << hash_bits, np.diff(offsets)
    )
    hashes = np.zeros(len(code_points), np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        num_ngrams = max(len(code_points) - shift, 0)
        hashes = (hashes[:num_ngrams] + code_points[shift:]) * HASH_MULTIPLIER_32
        key = row_prefixes[:num_ngrams] | (hashes >> np.uint32(32 - hash_bits))
        keys.append(key[row_prefixes[:num_ngrams] == row_prefixes[shift:]])
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(sorted_keys)
    unique_keys = sorted_keys[run_starts]
    features = (unique_keys & np.uint32((1 << hash_bits) - 1)).astype(np.int32)
    return (
        features,
        np.diff(run_starts, append=len(sorted_keys)),
        find_run_starts(unique_keys >> np.uint32(hash_bits)),
    )


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `_count_ngrams`, but with L2-normalised sublinear TF-IDF values in place of counts."""
    features, counts, starts = _count_ngrams(texts, len(idf).bit_length() - 1)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values**2, starts))
    return (
        features,
        values / np.repeat(norms, np.diff(starts, append=len(values))),
        starts,
    )


def _vectorize(idf: np.ndarray, texts: pa.Array) -> pa.Array:
    features, values, starts = _compute_tf_idf(texts, idf)
    offsets = np.append(starts, len(values)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column) for column in (features, values)
    ]
    return pa.StructArray.from_arrays(list_arrays, type=_SPARSE_VECTOR_TYPE)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Attributes:
        languages: The sorted class labels; empty if there was no training data.
        idf: The inverse document frequency of each hashed n-gram.
        weights: One row per hashed n-gram and one column per language, mostly zeros.
        temperature: The softmax temperature that calibrates the probabilities.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return one row of uncalibrated logits per text."""
        features, values, starts = _compute_tf_idf(texts, self.idf)
        class_logits = [
            np.add.reduceat(column[features] * values, starts)
            for column in self.weights.T
        ]
        return np.column_stack(class_logits).astype(np.float64)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its probability; ties go to the first label."""
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), _PREDICTION_TYPE)
        probabilities = softmax(self.logits(texts) / self.temperature)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        predicted = pa.array(self.languages).take(probabilities.argmax(axis=1))
        columns = [
            pc.if_else(has_letter, predicted, UNDETERMINED),
            pc.if_else(has_letter, probabilities.max(axis=1), 0.0),
        ]
        return pa.StructArray.from_arrays(columns, type=_PREDICTION_TYPE)


def _compute_idf(docs: DataFrame, num_docs: int, hash_bits: int) -> np.ndarray:
    """Compute smoothed inverse document frequencies over all `num_docs` documents."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(1 << hash_bits, np.int64)
        for batch in batches:
            for chunk in split_into_chunks(batch["text"], _CHUNK_BYTES):
                np.add.at(
                    doc_counts, _count_ngrams(batch["text"][chunk], hash_bits)[0], 1
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "seen": doc_counts[doc_counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_features, "feature long, seen long"
    )
    features, totals = partial_counts.groupBy("feature").sum("seen").toArrow().columns
    doc_frequencies = np.bincount(
        features.to_numpy(), totals.to_numpy(), 1 << hash_bits
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], per_language: int, workspace: Workspace
) -> DataFrame:
    """Sample at most `per_language` distinct texts per language, deterministically by hash.

    Held-out rows are flagged as `unseen`. The first rows of each language are never held out.
    """
    fractions = labelled.sparkSession.createDataFrame(
        [
            (lang, label, per_language / counts[lang])
            for label, lang in enumerate(sorted(counts))
        ],
        "lang string, label int, share double",
    )
    hashed = labelled.withColumn("example", xxhash64("lang", "text"))
    uniform_hash = shiftrightunsigned("example", 11) / 2**53
    sampled = hashed.join(F.broadcast(fractions), "lang").filter(
        uniform_hash < col("share")
    )
    texts = workspace.store(
        sampled.select("example", "label", "text").dropDuplicates(["example"])
    )
    # Rank only the hashes, so that a language's texts are never shuffled to a single task.
    selected_ids = F.slice(sort_array(collect_list("example")), 1, per_language)
    ranked = texts.groupBy("label").agg(
        posexplode(selected_ids).alias("place", "example")
    )
    splits = ranked.selectExpr(
        "example", f"(place + 1) % {_CALIBRATION_SHARE} = 0 AS unseen"
    )
    return texts.join(F.broadcast(splits), "example")


def _augment_with_excerpts(examples: DataFrame) -> DataFrame:
    length = 4 + pmod(F.hash("example"), lit(_EXCERPT_CHARS - 3))
    start = 1 + pmod("example", greatest(F.length("text") - length, lit(1))).cast("int")
    excerpt_cols = {
        "example": xxhash64("example"),
        "text": substring("text", start, length),
    }
    return examples.union(examples.withColumns(excerpt_cols))


def _calibrate_model(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.logits(texts)), pa.list_(pa.float64()))

    logits_col = apply_to_text(
        compute_logits, pa.list_(pa.float64()), size=_CHUNK_BYTES
    )
    scored = holdout.select("label", logits_col).toArrow()
    logits = pc.list_flatten(scored[1]).to_numpy().reshape(-1, len(model.languages))
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )


def fit_language_model(
    docs: DataFrame, per_language: int = 2000, learner: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train a classifier on the rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies are computed over all such rows. The weights are fitted on a sample of at
    most `per_language` distinct full texts per language, with a fifth held out to fit the
    temperature. No other column is read. If no rows qualify, the model has no languages.
    """
    texts = docs.selectExpr("string(lang) AS lang", "string(text) AS text")
    labelled = texts.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel((), np.ones(2, np.float32), np.zeros((2, 0), np.float32))
    hash_bits = min(_HASH_BITS, (_MOST_WEIGHTS // len(counts)).bit_length() - 1)
    idf = _compute_idf(labelled, sum(counts.values()), hash_bits)
    with Workspace(docs.sparkSession) as workspace:
        sample = _augment_with_excerpts(
            _sample_per_language(labelled, counts, per_language, workspace)
        )
        vector = apply_to_text(
            partial(_vectorize, idf), _SPARSE_VECTOR_TYPE, size=_CHUNK_BYTES
        )
        training = sample.filter("NOT unseen").withColumn("vector", vector)
        examples = training.select("example", "label", "vector.*")
        weights = fit_weights(
            workspace.store(examples), (len(idf), len(counts)), learner
        )
        model = LanguageModel(tuple(sorted(counts)), idf, weights)
        return _calibrate_model(model, sample.filter("unseen"))


def _with_prediction(
    docs: DataFrame, model: LanguageModel, output_col: str
) -> DataFrame:
    model_bc = broadcast(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        return model_bc.value.predict(texts)

    return docs.withColumn(
        output_col, apply_to_text(predict, _PREDICTION_TYPE, size=_CHUNK_BYTES)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as `lang_pred` and its calibrated probability as `score`.

    Each row is classified independently on its full text, so IDs and duplicates have no effect. A
    text that is null or has no letters gets `und` and 0, as does every text if the model has no
    languages. An empty input gives an empty result.
    """
    temp_col = unique_column_name(docs, "_prediction")
    output_cols = {name: col(temp_col)[name] for name in _PREDICTION_TYPE.names}
    return (
        _with_prediction(docs, model, temp_col).withColumns(output_cols).drop(temp_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep the documents classified as one of `languages` with a score of at least `min_score`.

    By default, all of the model's languages are allowed. A model with no languages cannot classify,
    so only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").cast("string").rlike(_LETTER_PATTERN))
    temp_col = unique_column_name(docs, "_prediction")
    prediction = col(temp_col)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages) if languages is None else languages
    )
    should_keep = is_allowed & (prediction["score"] >= min_score)
    return _with_prediction(docs, model, temp_col).filter(should_keep).drop(temp_col)
