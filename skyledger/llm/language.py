"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored slot by slot, one bit per language, so the AND of an n-gram's slots is the mask of all
languages that contain it. A text is assigned the language with the most set bits over its n-grams,
after correcting for the false positive rate of that language's filter.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    greatest,
    lit,
    shiftright,
)

from skyledger.llm.arrays import sizes_to_offsets
from skyledger.llm.frames import workspace
from skyledger.llm.texts import chunk_batches, make_text_udf
from skyledger.shipping import ship_package

UNDETERMINED = "und"
NGRAM_SIZES = (1, 3, 5)
MAX_FILTER_BYTES = 1 << 25
MAX_SLOT_BITS = 22

# Odd multipliers: one for the 32-bit rolling n-gram hash, and one per Bloom filter probe.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = (0x2C1B3C6D, 0x297A2D39, 0x7FEB352D)
_BITS_OF_MASK = np.arange(256)[:, None] >> np.arange(8) & 1
_BLOCK_LETTERS = 1 << 19
_BLOCKS_PER_COUNT = 24
_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit `i % 8` of `masks[i // 8, slot]` belongs to `languages[i]`."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(
        self, letters: np.ndarray, text_idx: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        shift = 32 - (self.masks.shape[1].bit_length() - 1)
        popcounts = np.zeros((len(self.masks), n_texts, 8))
        ngram_totals = np.zeros((n_texts, 1))
        for hashes, ngram_text_idx in _iter_ngram_hashes(letters, text_idx):
            slots = [
                (hashes * np.uint32(probe) >> shift).astype(np.intp)
                for probe in _PROBE_MULTIPLIERS
            ]
            for plane, counts in zip(self.masks, popcounts):
                match_masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
                histogram = np.bincount(
                    ngram_text_idx * 256 + match_masks, minlength=n_texts * 256
                )
                counts += histogram.reshape(n_texts, 256) @ _BITS_OF_MASK
            ngram_totals += histogram.reshape(n_texts, 256).sum(axis=1, keepdims=True)
        hit_rates = np.hstack(popcounts)[:, : len(self.languages)] / ngram_totals.clip(
            1
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def learn_languages(
    labelled_docs: DataFrame, min_frequency: float = 2e-6, min_ratio: float = 0.3
) -> LanguageFilters:
    """Build the language filters from the `text` of all rows with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    `min_frequency`, and at least `min_ratio` times its highest frequency in any language. The ratio
    excludes n-grams from quotations and mislabelled rows. Only the finished filters, at most
    `MAX_FILTER_BYTES`, are collected to the driver.
    """
    spark = labelled_docs.sparkSession
    ship_package(spark)
    training_df = labelled_docs.select(col("lang").cast("string"), "text").dropna()
    with workspace(spark, "language") as materializer:
        partial_counts = training_df.mapInArrow(
            _count_ngrams, "lang string, gram long, uses long"
        )
        counts = materializer(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        totals = sorted(counts.groupBy("lang").agg(F.sum("uses")).collect())
        n_planes = max(1, -(-len(totals) // 8))
        slot_bits = min(MAX_SLOT_BITS, (MAX_FILTER_BYTES // n_planes).bit_length() - 1)
        languages = tuple(language for language, _ in totals)

        language_idx = (
            array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
        )
        total = lit([total for _, total in totals]).cast("array<long>")[col("index")]
        frequency = col("uses") / total
        threshold = greatest(
            min_ratio * F.max(frequency).over(Window.partitionBy("gram")),
            lit(min_frequency),
        )
        slots = [
            shiftright(col("gram") * probe % 2**32, 32 - slot_bits)
            for probe in _PROBE_MULTIPLIERS
        ]
        set_bits = (
            counts.withColumn("index", language_idx.cast("int"))
            .withColumn("contained", frequency >= threshold)
            .filter("contained")
            .select("index", explode(array(*slots)).alias("slot"))
            .groupBy("index", shiftright("slot", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, slot % 64))").alias("bits"))
            .toArrow()
        )
    return _build_bit_sliced_filters(languages, set_bits, n_planes, slot_bits)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Add `lang_pred`, its `score` (the fraction of matching n-grams) and an `accepted` flag.

    A text that is null or has no letters is labelled `und`, scores 0 and is not accepted. Ties go
    to the first language in code point order. If the filters contain no languages, every text is
    labelled `und` and any text with a letter is accepted, as there is no basis for rejecting it.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: pa.Array) -> pa.Array:
        model = broadcast_filters.value
        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        if model.languages:
            language_scores = model.shares(*_normalize_letters(texts), len(texts))
            best_idx = np.where(has_letter, language_scores.argmax(axis=1), -1)
            score = language_scores.max(axis=1) * has_letter
        labels = np.array([*model.languages, UNDETERMINED], object)[best_idx]
        accepted = has_letter & (score >= (min_score if model.languages else 0))
        return pa.StructArray.from_arrays([labels, score, accepted], fields)

    fields = ["lang_pred", "score", "accepted"]
    prediction = make_text_udf(
        predict, "lang_pred string, score double, accepted boolean"
    )("text")
    return docs.withColumns({name: prediction[name] for name in fields})


def _build_bit_sliced_filters(
    languages: tuple[str, ...], set_bits: pa.Table, n_planes: int, slot_bits: int
) -> LanguageFilters:
    bitsets = np.zeros((len(languages), 1 << slot_bits - 6), "<i8")
    bitsets[set_bits["index"].to_numpy(), set_bits["word"].to_numpy()] = set_bits[
        "bits"
    ].to_numpy()
    masks = np.zeros((n_planes, 1 << slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for language_idx, bitset in enumerate(bitsets):
        bits = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        masks[language_idx // 8] |= bits << language_idx % 8
        fill_ratios[language_idx] = bits.mean()
    return LanguageFilters(languages, masks, fill_ratios ** len(_PROBE_MULTIPLIERS))


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            chunks = chunk_batches([batch.filter(pc.equal(batch["lang"], language))])
            blocks = (
                hashes
                for chunk in chunks
                for hashes, _ in _iter_ngram_hashes(*_normalize_letters(chunk["text"]))
            )
            while block_group := list(islice(blocks, _BLOCKS_PER_COUNT)):
                hashes, counts = np.unique(
                    np.concatenate(block_group), return_counts=True
                )
                columns = [
                    pa.repeat(language, len(hashes)),
                    hashes.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "uses"])


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and marks to lowercase, and others to a space."""
    table = np.full(sys.maxunicode + 1, _WORD_SEPARATOR, np.uint32)
    for character in map(chr, range(0x40000)):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded letters, with single spaces around words, and the text index of each."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace')} " for text in raw_texts]
    offsets = sizes_to_offsets([len(text) for text in padded])[:-1]
    letters = _case_folding_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = letters != _WORD_SEPARATOR
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[offsets] = True
    sizes = np.add.reduceat(keep_mask, offsets, dtype=np.int32)
    return letters[keep_mask], np.repeat(np.arange(len(texts), dtype=np.int32), sizes)


def _iter_ngram_hashes(
    letters: np.ndarray, text_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of n-gram hashes and their text indices, skipping n-grams that span texts."""
    for start in range(0, len(letters), _BLOCK_LETTERS):
        block = slice(start, start + _BLOCK_LETTERS + max(NGRAM_SIZES) - 1)
        block_letters = letters[block]
        block_text_idx = text_idx[block]
        hashes = block_letters * _ROLLING_HASH_MULTIPLIER
        for size in range(1, max(NGRAM_SIZES) + 1):
            if size in NGRAM_SIZES:
                end_text_idx = block_text_idx[size - 1 :]
                is_valid = (
                    end_text_idx == block_text_idx[: len(end_text_idx)]
                    if size > 1
                    else block_letters != _WORD_SEPARATOR
                )
                is_valid[_BLOCK_LETTERS:] = False
                yield hashes[is_valid], end_text_idx[is_valid]
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + block_letters[size:]
            ) * _ROLLING_HASH_MULTIPLIER
