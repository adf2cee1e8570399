import numpy as np
import pytest

from skyledger.llm import language
from skyledger.llm.language import identify_language, learn_languages
from tests.llm.corpus import SYLLABLES, collect_by_id, make_documents_df, generate_text
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    mislabelled_row = (0, generate_text("wrong", 200, "north"), "south")
    invalid_rows = [(0, None, "south"), (0, "ka lo", None), (0, "1", "no letters")]
    return make_documents_df(spark, [*rows, mislabelled_row, *invalid_rows])


def test_identifies_known_languages_in_unseen_texts_and_rejects_others(spark, labelled):
    known_samples = [
        (generate_text(-n, n, lang).upper(), lang)
        for lang in SYLLABLES
        for n in (1, 2, 5, 80_000)
    ]
    unknown_texts = [None, "", "123 ½ … 😀", "γλώσσα που δεν μάθαμε"]
    docs = make_documents_df(
        spark,
        enumerate(
            [*unknown_texts, *(text for text, _ in known_samples)], -len(unknown_texts)
        ),
    )
    actual = collect_by_id(
        identify_language(docs, learn_languages(labelled)).drop("text")
    )
    for i, (_, lang) in enumerate(known_samples):
        assert (
            actual[i]["lang_pred"] == lang
            and actual[i]["accepted"]
            and actual[i]["score"] > 0.7
        )
    for i in (-4, -3, -2):
        assert (actual[i]["lang_pred"], actual[i]["score"], actual[i]["accepted"]) == (
            "und",
            0,
            False,
        )
    assert actual[-1]["lang_pred"] in SYLLABLES and not actual[-1]["accepted"]


def test_saturated_bloom_filters_are_corrected_for_false_positives(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_FILTER_BYTES", 1 << 13)
    rng = np.random.default_rng(0)

    def generate_script_text(script_index, alphabet_size):
        return "".join(
            map(
                chr,
                0x4E00 + 100 * script_index + rng.integers(alphabet_size, size=20_000),
            )
        )

    rows = [
        (n, generate_script_text(n, 5 if n == 0 else 2), f"lang{n:02}")
        for n in range(11)
    ]
    filters = learn_languages(make_documents_df(spark, rows))
    assert filters.masks.nbytes <= 1 << 13 and filters.false_positive_rates[0] > 0.5

    # Without correction, the saturated filter would outscore lang10, which makes up a third of this text.
    mixed_text = (
        generate_script_text(10, 2)
        + generate_script_text(50, 90)
        + generate_script_text(51, 90)
    )
    (row,) = (
        identify_language(make_documents_df(spark, [(1, mixed_text)]), filters)
        .drop("text")
        .collect()
    )
    assert (row.lang_pred, row.score) == ("lang10", pytest.approx(1 / 3, abs=0.02))


def test_without_labels_predicts_und_and_rejects_texts_without_letters(spark):
    docs = make_documents_df(spark, [(1, "words"), (2, "42")])
    result = identify_language(docs, learn_languages(docs))
    assert collect_sorted_tuples(result, "doc_id", "lang_pred", "accepted") == [
        (1, "und", True),
        (2, "und", False),
    ]
