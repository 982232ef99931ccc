"""Document quality scoring using ordinal regression on hashed text features.

Two feature types share one weight vector. *Presence* features for words and word prefixes let a few words
determine the grade of a text of any length. They can only lower a grade; otherwise a long text could offset any
defect through word count alone. *Frequency* features for word shapes, such as ``Aa,`` or ``a###``, and for
consecutive repeated words capture the overall writing style, and can raise or lower a grade.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.llm import ordinal
from vaultloom.llm.ordinal import SparseRows
from vaultloom.llm.rows import store
from vaultloom.llm.texts import (
    LETTERS_AND_DIGITS,
    TokenizedBatch,
    to_binary_array,
    flatten_bytes,
    hash_strings,
    to_list_array,
    run_starts,
    text_bytes,
    with_computed_columns,
)

_MODEL_SCHEMA = "features array<int>, weights array<double>, grades array<long>, thresholds array<double>, examples long"
_FEATURE_BITS = 31
_NUM_FEATURES = 2**_FEATURE_BITS
_STEM_BYTES = (4, 5, 7)
# Shape features are few and each describes a whole text, so scale them up to weaken their regularization.
_SHAPE_SCALE = 10
# A word shape collapses each run of lowercase or non-ASCII letters to "a", uppercase to "A" and digits to "0".
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal regression model: ``weights`` for the hashed ``features``, ``thresholds`` between the
    ascending ``grades``, and the number of training ``examples``.
    """

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray
    examples: int

    def score(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.8,
    ) -> DataFrame:
        """Score the full ``text`` and add ``expected_grade``, ``tail_probability`` and ``keep`` columns.

        ``tail_probability`` is P(grade >= ``min_grade``), where ``min_grade`` defaults to the highest trained grade.
        ``keep`` is true if it reaches ``min_probability``, whose default makes a false positive cost four false negatives.

        Null, empty or blank texts get the lowest grade and probability 0, and are not kept. Rows are scored independently
        without a shuffle, so ids, ties and duplicates have no effect. Empty input returns no rows.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (self.features, np.append(self.weights, 0))
        )
        grades, thresholds = self.grades, self.thresholds
        grade_index = (
            len(grades) - 1 if min_grade is None else np.searchsorted(grades, min_grade)
        )

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            (feature_ids, weights), features = (
                broadcast_weights.value,
                extract_text_features(texts),
            )
            weight_indices = (
                pc.index_in(features.columns, pa.array(feature_ids, pa.int32()))
                .fill_null(-1)
                .to_numpy()
            )
            tail_probs = ordinal.tail_probabilities(
                replace(features, columns=weight_indices).times(weights), thresholds
            )
            has_words = np.diff(features.bounds) > 0
            return {
                "expected_grade": np.where(
                    has_words, -np.diff(tail_probs) @ grades, grades[0]
                ),
                "tail_probability": np.where(has_words, tail_probs[:, grade_index], 0),
                "keep": has_words & (tail_probs[:, grade_index] >= min_probability),
            }

        schema = "expected_grade double, tail_probability double, keep boolean"
        return with_computed_columns(docs, text_bytes(), score_batch, schema)


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = 6000, penalty: float = 0.5
) -> QualityModel:
    """Train a model on the documents that have an integer ``grade`` in ``ratings``, where higher is better.

    The model is fitted in a single task on at most ``max_examples`` rated texts, sampled by a hash of
    ``doc_id``. A larger ``penalty`` produces a sparser model.

    Ratings with a null id, a null grade or no matching document are ignored, as are texts without words and duplicate
    rows. A document with multiple ratings uses the lowest. With fewer than two distinct grades there is nothing to fit,
    and the model keeps every text that has words.
    """
    min_grades = (
        ratings.filter("grade IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_grades = (
        min_grades.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )

    def featurize_batch(texts: pa.Array) -> dict[str, pa.Array]:
        features = extract_text_features(texts)
        return {
            "columns": to_list_array(features.columns, features.bounds),
            "values": to_list_array(features.values, features.bounds),
        }

    examples = (
        docs.select("doc_id", text_bytes())
        .join(F.broadcast(sampled_grades), "doc_id")
        .distinct()
    )
    examples = with_computed_columns(
        examples,
        F.col("text"),
        featurize_batch,
        "columns array<int>, values array<float>",
    ).drop("text")
    # Reapply the limit because different texts may share an id.
    examples = (
        store(examples)
        .filter(F.size("columns") > 0)
        .orderBy(*sample_order, "columns")
        .limit(max_examples)
    )
    model_rows = (
        examples.coalesce(1)
        .mapInArrow(partial(_fit, penalty=penalty), _MODEL_SCHEMA)
        .collect()
    )
    *arrays, num_examples = model_rows[0] if model_rows else ([], [], [0], [], 0)
    return QualityModel(*map(np.array, arrays), num_examples)


def _fit(batches: Iterator[pa.RecordBatch], penalty: float) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield its fields as a single row, or nothing if there are no examples."""
    if not (batches := list(filter(len, batches))):
        return
    examples = pa.concat_batches(batches)
    grades, grade_indices = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    encoded_columns = examples["columns"].values.dictionary_encode()
    features = encoded_columns.dictionary.to_numpy()
    values = examples["values"]
    feature_matrix = SparseRows(
        values.offsets.to_numpy(),
        encoded_columns.indices.to_numpy(),
        values.values.to_numpy(),
    )
    weights, thresholds = ordinal.fit(
        feature_matrix, grade_indices, features % 2 == 1, penalty
    )
    fields = (
        features[weights != 0],
        weights[weights != 0],
        grades.astype(np.int64),
        thresholds,
        len(examples),
    )
    yield pa.record_batch(
        [[field] for field in fields],
        ["features", "weights", "grades", "thresholds", "examples"],
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return one sparse row per text: 1 per word and stem, and the scaled square root of each shape's relative frequency."""
    words = TokenizedBatch.of(texts, LETTERS_AND_DIGITS)
    tokens = TokenizedBatch.of(texts, lower=False)
    stem_hashes = [
        _hash_distinct(pc.binary_slice(words.vocabulary, 0, size))[words.ids]
        for size in _STEM_BYTES
    ]
    shape_hashes = _hash_distinct(_word_shapes(tokens.vocabulary))[tokens.ids]
    shape_hashes[1:][(np.diff(tokens.ids) == 0) & (np.diff(tokens.owners) == 0)] = 0

    def pack_coords(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Pack each row index and an even column index into one integer. Odd columns are reserved for shapes."""
        return row_ids << _FEATURE_BITS | hashes.view(np.int64) & (_NUM_FEATURES - 2)

    presence_coords = [
        pack_coords(words.owners, hashes) for hashes in (words.hashes, *stem_hashes)
    ]
    coords = np.sort(
        np.concatenate([*presence_coords, pack_coords(tokens.owners, shape_hashes) | 1])
    )
    starts = run_starts(coords)
    row_ids = coords[starts] >> _FEATURE_BITS
    columns = (coords[starts] & (_NUM_FEATURES - 1)).astype(np.int32)
    frequencies = np.diff(starts, append=len(coords)) / tokens.counts[row_ids]
    values = np.where(
        columns & 1,
        _SHAPE_SCALE * np.sqrt(frequencies, dtype=np.float32),
        np.float32(1),
    )
    return SparseRows(
        np.searchsorted(row_ids, np.arange(len(texts) + 1)), columns, values
    )


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(vocabulary)
    char_classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    is_run_start = np.zeros(len(char_classes), bool)
    is_run_start[run_starts(char_classes)] = is_run_start[offsets[:-1]] = True
    return to_binary_array(
        char_classes[is_run_start],
        np.searchsorted(np.flatnonzero(is_run_start), offsets),
    )


def _hash_distinct(strings: pa.Array) -> np.ndarray:
    encoded = strings.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
