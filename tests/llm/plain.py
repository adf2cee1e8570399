"""Naive reference implementations used to verify the operators' results."""

import re
import string
from itertools import combinations

from skyledger.llm.fingerprints import PARAGRAPH_CHARS


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0


ENTITY_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda match: passes_luhn(extract_digits(match))),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def entity_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in ENTITY_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_contamination(text, items, limits):
    tokens = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        size = limits.window(len(item_tokens))
        windows = [
            item_tokens[start : start + size]
            for start in range(len(item_tokens) - size + 1)
        ]
        for start in range(len(tokens)):
            if tokens[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def without_repeats(texts, length):
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((len(data), spans, retained_bytes))
    return results


def shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def near_duplicate_groups(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    components = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and components[i] != components[j]
            and 100 * len(a & b) >= similarity.percent * len(a | b)
        ):
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component_id == max_id else component_id
                for component_id in components
            ]
    return {
        i: {
            "doc_id": i,
            "n_shingles": len(doc_shingles),
            "component_id": component_id,
            "kept": i == component_id,
        }
        for i, (doc_shingles, component_id) in enumerate(zip(shingle_sets, components))
    }


def split_paragraphs(text):
    paragraphs = set()
    for remaining in (text or "").split("\n"):
        while remaining := remaining.lstrip(string.whitespace):
            paragraphs.add(remaining[:PARAGRAPH_CHARS].rstrip(string.whitespace))
            remaining = remaining[PARAGRAPH_CHARS:]
    return paragraphs


def likeness(text, other_text):
    a = split_paragraphs(text)
    b = split_paragraphs(other_text)
    return len(a & b) / len(a | b) if a | b else 1
