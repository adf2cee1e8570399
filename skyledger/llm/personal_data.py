"""Redaction of personal data (PII) and of co-occurring terms that could re-identify it.

Protected entities are detected with regular expressions. A term's disclosure score is its pointwise
mutual information with an entity, divided by the entity's information content, -log P(entity)
(Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).
The score is 1 if the term never occurs without the entity, and 0 if the two are independent.
Probabilities are relative document frequencies over the whole corpus. Only built-in Spark SQL
functions are used.

A single co-occurrence may be coincidental, so such a pair is smoothed as if the term had also
occurred once without the entity. The score of a unique term and a unique entity then approaches 1
in a large corpus, but never reaches it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from skyledger.functions.common import with_pushdown_barrier
from skyledger.llm.expressions import (
    paged_substring,
    let,
    find_match_spans,
    split_into_pages,
    prefix_scan,
)
from skyledger.llm.frames import (
    Materializer,
    join_to_documents,
    pack_row,
    document_key,
    materialize,
    unpack_row,
    workspace,
)
from skyledger.operators.skew import prepare_for_skew_join

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_SPANS_DDL = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class EntityType:
    """A type of protected entity.

    `identity` normalizes a match of `pattern` to its canonical form, or returns null if the match
    is invalid. `hint` is a cheaper prefilter pattern used to skip texts that cannot match.
    """

    name: str
    hint: str
    pattern: str
    identity: Callable[[Column], Column] = lower


def _validate_ip_address(match: Column) -> Column:
    return when(
        match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), match
    )


def _extract_digits(match: Column, min_digits: int, max_digits: int) -> Column:
    digits = regexp_replace(match, "[^0-9]", "")
    return when(length(digits).between(min_digits, max_digits), digits)


def _normalize_card_number(match: Column) -> Column:
    def validate_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, pos_from_right: Column) -> Column:
            value = substring(digits, -pos_from_right, 1).cast("int") * (
                2 - pos_from_right % 2
            )
            return acc + when(value > 9, value - 9).otherwise(value)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(checksum % 10 == 0, digits)

    return let(_extract_digits(match, 13, 19), validate_luhn)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityType(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _validate_ip_address
    ),
    EntityType("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _normalize_card_number),
    EntityType(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: _extract_digits(match, 9, 15),
    ),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure score thresholds for redacting a term.

    Every term in the same document as an entity is scored, regardless of their distance. A term is
    replaced by a class placeholder at or above `generalise_at`, and removed at or above `remove_at`.
    """

    generalise_at: float = 0.8
    remove_at: float = 1.0


def sanitise(
    docs: DataFrame,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Add `entity_spans`, `term_spans` and the `sanitised` text with all those spans replaced.

    Spans are (kind, start, end, replacement), with code point offsets and an exclusive end, ordered
    by kind and then by start. Entity types are matched independently, so spans may overlap, in
    which case the first span's replacement is used. Null texts and texts without an entity are
    unchanged. Every row counts as a document in the statistics, including duplicates.
    """
    rows = pack_row(docs, document_key())
    rows = rows.withColumn(
        "entities",
        with_pushdown_barrier(_find_entity_spans(col("row.text"), entity_types)),
    )
    has_entities = size("entities") > 0
    with workspace(docs.sparkSession, "disclosure") as store:
        pii_docs = rows.filter(has_entities).select("doc", "row.text", "entities")
        pii_docs = store(
            pii_docs.withColumn("row_number", monotonically_increasing_id())
        )
        disclosing_terms = store(_find_disclosing_terms(docs, pii_docs, policy, store))
        term_spans_by_doc = materialize(
            _find_term_spans(pii_docs, disclosing_terms, policy)
        )

    empty_spans = array().cast(_SPANS_DDL)
    entity_spans = transform("entities", lambda span: span.dropFields("entity"))
    term_spans = coalesce("term_spans", empty_spans)
    # Only texts that contain entities go through the join.
    redacted = unpack_row(
        join_to_documents(rows.filter(has_entities), term_spans_by_doc),
        entity_spans=entity_spans,
        term_spans=term_spans,
        sanitised=_replace_spans(col("row.text"), concat(entity_spans, term_spans)),
    )
    unchanged = unpack_row(
        rows.filter(~has_entities),
        entity_spans=empty_spans,
        term_spans=empty_spans,
        sanitised=col("row.text"),
    )
    return redacted.union(unchanged)


def _find_disclosing_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy, store: Materializer
) -> DataFrame:
    """Return each `term` that discloses an entity in its `doc`, with its maximum `disclosure`."""
    information_content = log(lit(docs.count()) / col("with_entity"))

    def score_disclosure(cooccurrences: Column) -> Column:
        smoothed_term_count = col("with_term") + (cooccurrences == 1).cast("long")
        return 1 + try_divide(
            log(cooccurrences / smoothed_term_count), information_content
        )

    tokens = array_distinct(regexp_extract_all("text", lit(_TERM_PATTERN), 0))
    term = explode(array_distinct(transform(tokens, lambda token: lower(token))))
    doc_frequencies = (
        docs.select(term.alias("term"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    terms = pii_docs.select("doc", "row_number", term.alias("term"))
    threshold = min(policy.generalise_at, policy.remove_at)
    # Co-occurrences cannot exceed the smaller document frequency, so pruning on this upper bound
    # drops no disclosing term.
    candidate_pairs = store(
        terms.join(prepare_for_skew_join(doc_frequencies).hint("shuffle_hash"), "term")
        .join(_entities_by_row(pii_docs).hint("shuffle_hash"), "row_number")
        .filter(score_disclosure(least("with_entity", "with_term")) >= threshold)
        .drop("row_number")
    )
    disclosing_pairs = (
        candidate_pairs.groupBy("entity", "term", "with_entity", "with_term")
        .count()
        .select("entity", "term", score_disclosure(col("count")).alias("disclosure"))
        .filter(col("disclosure") >= threshold)
    )
    return (
        candidate_pairs.join(disclosing_pairs.hint("shuffle_hash"), ["entity", "term"])
        .groupBy("doc", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _entities_by_row(pii_docs: DataFrame) -> DataFrame:
    """Return each row's entities with their document frequency (`with_entity`).

    Entities that occur in exactly the same rows, compared by a 128-bit digest, have identical
    disclosure scores. Keeping one representative avoids a cross product of entities and terms for
    documents such as address lists.
    """
    row_entities = pii_docs.select(
        "row_number", explode(array_distinct("entities.entity")).alias("entity")
    )
    digest = struct(*(bit_xor(xxhash64(lit(seed), "row_number")) for seed in range(2)))
    representatives = (
        row_entities.groupBy("entity")
        .agg(count("*").alias("with_entity"), digest.alias("rows"))
        .groupBy("with_entity", "rows")
        .agg(F.min("entity").alias("entity"))
    )
    return row_entities.join(
        representatives.drop("rows").hint("shuffle_hash"), "entity"
    )


def _find_entity_spans(text: Column, entity_types: Sequence[EntityType]) -> Column:
    """Return the spans of valid matches, each with a hash that identifies its `entity`."""

    def find_spans_for_type(text: Column, entity_type: EntityType) -> Column:
        def build_span(match: Column) -> Column:
            return struct(
                lit(entity_type.name).alias("kind"),
                *(match[field].alias(field) for field in ("start", "end")),
                lit(f"[{entity_type.name.upper()}]").alias("replacement"),
                md5(
                    concat(lit(entity_type.name), entity_type.identity(match["value"]))
                ).alias("entity"),
            )

        spans = transform(find_match_spans(text, entity_type.pattern), build_span)
        return F.filter(spans, lambda span: span["entity"].isNotNull())

    hint_matches = [
        text.rlike(hint)
        for hint in dict.fromkeys(entity_type.hint for entity_type in entity_types)
    ]
    all_spans = concat(
        *(find_spans_for_type(text, entity_type) for entity_type in entity_types)
    )
    return when(array_contains(array(*hint_matches), True), all_spans).otherwise(
        array()
    )


def _term_placeholder(term: Column) -> Column:
    has_number = term.rlike(r"\p{N}")
    is_capitalized = term.rlike(r"^\p{Lu}")
    return (
        when(has_number, "[NUMBER]").when(is_capitalized, "[NAME]").otherwise("[WORD]")
    )


def _find_term_spans(
    pii_docs: DataFrame, disclosing_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the spans of each document's disclosing terms, excluding those inside an entity."""
    texts = join_to_documents(
        pii_docs, disclosing_terms.select("doc").distinct(), "semi"
    )
    is_removed = col("disclosure") >= policy.remove_at
    replacement = when(is_removed, "").otherwise(_term_placeholder(col("value")))
    terms = (
        texts.select("doc", inline(find_match_spans(col("text"), _TERM_PATTERN)))
        .withColumn("term", lower("value"))
        .join(disclosing_terms.hint("shuffle_hash"), ["doc", "term"])
        .select("doc", "start", "end", replacement.alias("replacement"))
    )
    entities = pii_docs.select("doc", inline("entities"))
    masks = entities.select("doc", "start", col("end").alias("masked_to"))
    masked_to = F.max("masked_to").over(Window.partitionBy("doc").orderBy("start"))
    span = struct(lit("term").alias("kind"), "start", "end", "replacement")
    return (
        terms.unionByName(masks, allowMissingColumns=True)
        .withColumn("masked_to", coalesce(masked_to, lit(0)))
        .filter(col("end") > col("masked_to"))
        .groupBy("doc")
        .agg(sort_array(collect_set(span)).alias("term_spans"))
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    def apply_replacements(
        spans: Column, running_max_ends: Column, pages: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, i - 1), lit(0))
            segment = concat(
                paged_substring(pages, prev_end, span["start"]), span["replacement"]
            )
            return when(span["start"] >= prev_end, segment)

        suffix = substr(text, array_max(running_max_ends) + 1)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    def to_sortable_span(span: Column) -> Column:
        return struct(
            *(span[field].alias(field) for field in ("start", "end", "replacement"))
        )

    return let(
        sort_array(transform(spans, to_sortable_span)),
        lambda spans: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: let(
                split_into_pages(text),
                lambda pages: apply_replacements(spans, max_ends, pages),
            ),
        ),
    )
