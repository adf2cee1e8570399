"""All addresses, numbers and names in these tests are synthetic."""

import math
import random
import re

from skyledger.llm.personal_data import DisclosurePolicy, sanitise
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, words


def get_spans(row, column):
    return [(span["kind"], span["start"], span["end"]) for span in row[column]]


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(3)
    parts = ["a@b.example", "_d@e.f", "@", ".", "-", " ", " ", "😀é", "\n"]
    parts += ["10.0.0.255", "1.2.3.256", "0001.02.3.4"]
    parts += ["4111 1111-1111 1111", "4111111111111112", "+1 (555) 010-0199", "+1 2"]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=9)) for _ in range(400))]
    actual = collect_by_id(sanitise(make_documents_df(spark, enumerate(texts))))
    for i, text in enumerate(texts):
        assert get_spans(actual[i], "entity_spans") == plain.entity_spans(text), text
    assert [
        actual[i]["sanitised"] for i in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS


def test_quasi_identifiers_are_removed_or_generalised(spark):
    texts = ["ask the Fennwick baker Quorra at 😀 q@shop.example today"] * 3
    texts += [
        "the Fennwick fair",
        *(f"ask the baker at noon today {'x' * n}" for n in range(60)),
    ]
    actual = collect_by_id(sanitise(make_documents_df(spark, enumerate(texts))))
    assert actual[0]["sanitised"] == "ask the [NAME] baker  at 😀 [EMAIL] today"
    assert [actual[i]["sanitised"] for i in range(3, len(texts))] == texts[3:]


def test_quasi_identifier_is_removed_throughout_document(spark):
    filler = "and so on " * 200
    texts = [f"Quorra q@shop.example {filler}QUORRA, Fennwick"] * 2 + [filler] * 20
    actual = collect_by_id(sanitise(make_documents_df(spark, enumerate(texts))))
    assert actual[0]["sanitised"] == f" [EMAIL] {filler}, "
    assert len(actual[1]["term_spans"]) == 3


def test_unique_name_cooccurring_with_unique_email_is_generalised(spark):
    texts = ["ask Quorra at q@shop.example today", *["ask at noon today"] * 60]
    actual = collect_by_id(sanitise(make_documents_df(spark, enumerate(texts))))
    assert actual[0]["sanitised"] == "ask [NAME] at [EMAIL] today"


def test_term_spans_match_brute_force_reference(spark):
    rng = random.Random(5)
    policy = DisclosurePolicy(generalise_at=0.35)
    vocabulary = sorted(set(words("terms", 60, "east"))) + [
        "a@x.example",
        "b@x.example",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=8)) for _ in range(80)]

    def extract_terms(text):
        return [(match[0], *match.span()) for match in re.finditer(r"\w+", text)]

    def is_masked(text, start, end):
        return any(
            span_start <= start and end <= span_end
            for _, span_start, span_end in plain.entity_spans(text)
        )

    pairs_by_doc = [
        [
            (text[span_start:span_end], term, start, end)
            for _, span_start, span_end in plain.entity_spans(text)
            for term, start, end in extract_terms(text)
            if not is_masked(text, start, end)
        ]
        for text in texts
    ]

    def is_disclosure_risk(entity, term):
        texts_with_term = [
            text
            for text in texts
            if term in [token[0] for token in extract_terms(text)]
        ]
        joint_count = sum(entity in text for text in texts_with_term)
        p_entity = sum(entity in text for text in texts) / len(texts)
        pmi = math.log(
            joint_count / (len(texts_with_term) + (joint_count == 1)) / p_entity
        )
        return pmi >= -policy.generalise_at * math.log(p_entity)

    expected = [
        sorted({("term", *pair[2:]) for pair in pairs if is_disclosure_risk(*pair[:2])})
        for pairs in pairs_by_doc
    ]
    actual = collect_by_id(
        sanitise(make_documents_df(spark, enumerate(texts)), policy=policy)
    )
    assert [get_spans(actual[i], "term_spans") for i in range(len(texts))] == expected
    assert 0 < sum(map(len, expected)) < sum(map(len, pairs_by_doc)) / 2


def test_scales_to_long_character_runs_and_entity_lists(spark):
    email_list = " ".join(f"é u{n}@list.example" for n in range(5_000))
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "a." * 100_000 + "z",
        email_list,
    ]
    actual = collect_by_id(sanitise(make_documents_df(spark, enumerate(texts))))
    assert [len(actual[i]["entity_spans"]) for i in range(4)] == [0, 0, 1, 5_000]
    assert actual[3]["sanitised"] == " ".join(["é [EMAIL]"] * 5_000)


def test_overlapping_spans_are_replaced_once(spark):
    (row,) = sanitise(
        make_documents_df(spark, [(1, "to root@10.0.0.1.example, now")])
    ).collect()
    assert [span.kind for span in row.entity_spans] == ["email", "ip"]
    assert row.sanitised == "to [EMAIL], now"
