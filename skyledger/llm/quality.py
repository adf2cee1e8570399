"""Text quality scoring with an additive model over simple surface statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from skyledger.llm.additive_model import AdditiveModel, BoostingParams, fit
from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    explode_indices,
    to_list_array,
    find_equal_runs,
)
from skyledger.llm.texts import (
    WHITESPACE,
    Texts,
    make_text_udf,
    build_translation_table,
)

# Bytes of non-ASCII characters belong to none of these classes.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(None, b".,;:!?"),
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "long_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_triples",
    "closed_lines",
)

_WORD_RULE = build_translation_table(WHITESPACE, ignore_case=True)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model to the documents in `labels(doc_id, quality)`, where a quality of 1 means good.

    Training uses at most `max_examples` labelled rows, sampled by a hash of `doc_id`. Null labels
    and labels without a matching document are ignored. If none remain, every text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality") == 1).cast("int").alias("good")
    ).dropna()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    valid_labels = valid_labels.withColumn(
        "draw", pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    )
    sampled_labels = valid_labels.filter(col("draw") < max_examples).orderBy(
        "draw", "doc_id", "good"
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(sampled_labels.limit(max_examples)), "doc_id"
    )
    features = make_text_udf(_feature_lists, "array<double>")("text").alias("features")
    examples = examples.select("draw", features, "good")
    sample = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    feature_values = sample["features"].combine_chunks().flatten().to_numpy()
    return fit(
        feature_values.reshape(-1, len(FEATURES)), sample["good"].to_numpy(), params
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that the text is good, and `predicted`, 1 if score >= threshold.

    A null or empty text has all-zero features and is scored like any other.
    """

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    score = make_text_udf(predict_proba, "double")("text")
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def text_features(column: pa.Array) -> np.ndarray:
    """Compute `FEATURES` for each text. Non-log features are fractions of bytes, words or lines."""
    texts = Texts.of(column)
    words = texts.words(_WORD_RULE)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_idx, positions = explode_indices(words.counts)

    def compute_ratio(
        indices: np.ndarray, totals: np.ndarray, weights: np.ndarray = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(column)) / np.maximum(totals, 1)

    byte_classes = np.frombuffer(texts.data.translate(_CLASS_OF_BYTE), np.uint8)
    n_bytes = texts.sizes.clip(1)
    features = {
        name: np.add.reduceat(
            byte_classes == class_id, texts.offsets[:-1], dtype=np.int32
        )
        / n_bytes
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }
    newline_offsets = np.flatnonzero(texts.array == ord("\n"))
    last_word_idx = np.setdiff1d(
        np.searchsorted(words.starts, newline_offsets) - 1, [-1]
    )
    n_lines = np.bincount(text_idx[last_word_idx], minlength=len(column))
    has_terminal_punct = np.isin(
        texts.array[words.ends[last_word_idx] - 1], list(b".!?\"'")
    )
    distinct_word_text_idx, word_freqs = _count_hashes_per_text(hashes, text_idx)
    max_word_freq = np.zeros(len(column), np.int64)
    np.maximum.at(max_word_freq, distinct_word_text_idx, word_freqs)
    trigrams = (
        hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]
    ) * GOLDEN_RATIO_64 + hashes[2:]
    is_within_text = positions[2:] >= 2
    trigram_text_idx, trigram_freqs = _count_hashes_per_text(
        trigrams[is_within_text], text_idx[2:][is_within_text]
    )
    is_doubled = (hashes[1:] == hashes[:-1]) & (positions[1:] > 0)

    features |= {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(compute_ratio(text_idx, words.counts, lengths)),
        "log_words_per_line": np.log1p(words.counts / n_lines.clip(1)),
        "short_words": compute_ratio(text_idx, words.counts, lengths <= 3),
        "long_words": compute_ratio(text_idx, words.counts, lengths > 12),
        "distinct_words": compute_ratio(distinct_word_text_idx, words.counts),
        "top_word": max_word_freq / words.counts.clip(1),
        "doubled_words": compute_ratio(text_idx[1:][is_doubled], words.counts),
        "repeated_triples": compute_ratio(
            trigram_text_idx, words.counts, trigram_freqs - 1
        ),
        "closed_lines": compute_ratio(
            text_idx[last_word_idx], n_lines, has_terminal_punct
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _count_hashes_per_text(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys = np.sort(text_idx << 40 | (hashes >> 24).view(np.int64))
    starts, counts = find_equal_runs(keys)
    return keys[starts] >> 40, counts


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
    )
