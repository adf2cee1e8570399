import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.additive_model import BoostingParams, fit
from skyledger.llm.quality import FEATURES, learn_quality, score_quality, text_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def made_up_text(seed):
    """Generate high-quality text for even seeds and one of three low-quality variants for odd seeds."""
    tokens = words(seed, 30 + seed % 50)
    low_quality_texts = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:3] * 20) + ".",
    ]
    return low_quality_texts[seed % 3] if seed % 2 else " ".join(tokens) + "."


def test_model_trained_on_bounded_sample_classifies_held_out_texts(spark):
    docs = make_documents_df(
        spark,
        [*enumerate(map(made_up_text, range(600))), *enumerate(EDGE_CASE_TEXTS, 600)],
    )
    labels = [(n, 1 - n % 2) for n in range(400)] + [
        (600, 0),
        (601, None),
        (None, 1),
        (9_999, 0),
    ]
    model = learn_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=150
    )
    actual = collect_by_id(score_quality(docs, model))
    assert [actual[n]["predicted"] for n in range(400, 600)] == [1, 0] * 100
    assert all(0 <= row["score"] <= 1 for row in actual.values())


def test_without_labels_every_text_scores_one_half(spark):
    docs = make_documents_df(spark, [(1, None), (2, generate_text(1, 9))])
    model = learn_quality(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert (
        collect_sorted_tuples(score_quality(docs, model), "score", "predicted")
        == [(0.5, 1)] * 2
    )


def test_pairwise_terms_capture_interactions_that_main_effects_miss():
    features = np.random.default_rng(0).uniform(-1, 1, (4_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:])

    pairwise_model, baseline_model = (
        fit(features[:3_000], labels[:3_000], BoostingParams(pairs=n)) for n in (1, 0)
    )
    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    assert (
        compute_accuracy(pairwise_model) > 0.95
        and compute_accuracy(baseline_model) < 0.6
    )


def test_features_match_manual_counts_regardless_of_adjacent_rows():
    text = "Go go to A1 go go to\n\nextraordinarily é."
    byte_counts = {"lower_case": 26, "upper_case": 2, "digits": 1, "stops": 1}
    word_counts = {
        "short_words": 8,
        "long_words": 1,
        "distinct_words": 5,
        "top_word": 4,
    }
    word_counts |= {"doubled_words": 2, "repeated_triples": 1}
    expected = {name: count / 41 for name, count in byte_counts.items()}
    expected |= {name: count / 9 for name, count in word_counts.items()}
    expected |= {
        "log_words": np.log(10),
        "log_word_length": np.log1p(32 / 9),
        "closed_lines": 0.5,
    }
    expected |= {"log_words_per_line": np.log(5.5), "exclamations": 0, "symbols": 0}
    features = text_features(pa.array(["go", text, None, "é. go"]))
    assert dict(zip(FEATURES, features[1])) == pytest.approx(expected)
    assert not features[2].any() and not text_features(pa.array([""])).any()
