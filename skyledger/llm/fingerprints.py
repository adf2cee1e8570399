"""Text fingerprints for recovering the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests (Eppstein et
al., "What's the difference?", 2011). Each digest is added to one cell in each of three rows.
Subtracting two tables cancels the digests they have in common. The rest are decoded by peeling: a
pure cell, which holds a single digest, yields that digest, and removing it from its other cells
exposes more pure cells. If peeling stalls, there were too many differences for the table width, and
both tables are rebuilt four times as wide.

Tables are stored sparsely, as arrays of their non-empty cells. All operations are row-level
expressions that use only built-in Spark SQL functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from skyledger.llm.expressions import let
from skyledger.llm.frames import pack_row, unpack_row

WIDTH = 16

# Longer paragraphs are split, so that texts without line breaks can still match partially.
PARAGRAPH_CHARS = 200

_PARAGRAPH_PATTERN = rf"\S(?:[^\n]{{0,{PARAGRAPH_CHARS - 2}}}\S)?"
_NUM_HASHES = 3
_MAX_RESIZES = 12
_MAX_PEEL_ROUNDS = 24
_CELL_FIELDS = {"cell": "int", "count": "int", "digests": "long", "checks": "int"}
_DIFF_DDL = (
    "struct<complete: boolean, removed: array<long>, added: array<long>, width: int>"
)


def compare_versions(
    df: DataFrame, base_col: str, other_cols: Sequence[str]
) -> DataFrame:
    """Fingerprint the given text columns and compare each of `other_cols` with `base_col`.

    Adds `<name>_fingerprint` for every given column and `<name>_changes` for each of `other_cols`.
    The latter holds the digests of the `removed` and `added` paragraphs, the table `width` needed
    to decode them, and `likeness`, the Jaccard similarity of the two paragraph sets. Paragraph
    order and duplicates are ignored. Null, empty and blank texts have no paragraphs, and any two
    of them have a similarity of 1.
    """
    text_cols = [base_col, *other_cols]
    digests = array(*(paragraph_digests(col(name)) for name in text_cols))
    tables = transform("digests", lambda text_digests: sketch(text_digests, lit(WIDTH)))
    sketched_df = pack_row(df, digests.alias("digests")).withColumn("tables", tables)
    new_columns = {
        f"{name}_fingerprint": serialize_fingerprint(col("tables")[i])
        for i, name in enumerate(text_cols)
    }
    new_columns |= {
        f"{name}_changes": _diff_from_base(i) for i, name in enumerate(other_cols, 1)
    }
    return unpack_row(sketched_df, **new_columns)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct, positive digests of a text's trimmed, non-blank lines."""
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH_PATTERN), 0)
    digests = transform(
        paragraphs, lambda paragraph: shiftrightunsigned(xxhash64(paragraph), 2) + 1
    )
    return array_distinct(digests)


def sketch(digests: Column, width: Column) -> Column:
    """Build an IBLT from `digests`, with `width` cells in each row."""
    return _sum_by_cell(_cell_updates(digests, width))


def difference(old_table: Column, new_table: Column, width: Column) -> Column:
    """Decode the difference of two IBLTs by peeling. The result is partial unless `complete`."""

    def make_state(cells: Column, decoded: Column) -> Column:
        return let(
            cells,
            lambda cells: struct(
                cells.alias("cells"),
                _decode_pure_cells(cells).alias("next"),
                decoded.alias("found"),
            ),
        )

    def peel(state: Column, _: Column) -> Column:
        removals = _cell_updates(
            transform(state["next"], lambda digest: -digest), width
        )
        cells = _sum_by_cell(concat(state["cells"], removals))
        next_state = make_state(cells, concat(state["found"], state["next"]))
        return when(size(state["next"]) == 0, state).otherwise(next_state)

    def build_result(final_state: Column) -> Column:
        added = F.filter(transform(final_state["found"], lambda d: -d), lambda d: d > 0)
        return struct(
            (size(final_state["cells"]) == 0).alias("complete"),
            sort_array(F.filter(final_state["found"], lambda d: d > 0)).alias(
                "removed"
            ),
            sort_array(added).alias("added"),
            width.alias("width"),
        )

    negated = transform(
        new_table,
        lambda c: _cell_struct(c["cell"], -c["count"], c["digests"], c["checks"]),
    )
    initial_state = make_state(
        _sum_by_cell(concat(old_table, negated)), array().cast("array<long>")
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_PEEL_ROUNDS)), initial_state, peel, build_result
    )


def serialize_fingerprint(table: Column) -> Column:
    """Serialize an IBLT to a string that can be stored and compared without the source text."""
    cells = transform(
        table, lambda cell: concat_ws(":", *(cell[name] for name in _CELL_FIELDS))
    )
    return concat(lit("["), array_join(cells, ","), lit("]"))


def parse_fingerprint(fingerprint: Column) -> Column:
    """Parse the output of `serialize_fingerprint` back into an IBLT."""

    def parse_cell(parts: Column) -> Column:
        return _cell_struct(
            *(
                parts[i].cast(data_type)
                for i, data_type in enumerate(_CELL_FIELDS.values())
            )
        )

    cells = regexp_extract_all(fingerprint, lit("[-0-9:]+"), 0)
    return transform(cells, lambda cell: let(split(cell, ":"), parse_cell))


def _diff_from_base(version_idx: int) -> Column:
    """Diff a version against the base, widening the tables until decoding is complete."""

    def try_decode(previous_diff: Column, n_resizes: Column) -> Column:
        width = call_function("shiftleft", lit(WIDTH), 2 * n_resizes)
        old_table, new_table = (
            when(n_resizes == 0, col("tables")[i]).otherwise(
                sketch(col("digests")[i], width)
            )
            for i in (0, version_idx)
        )
        return when(previous_diff["complete"], previous_diff).otherwise(
            difference(old_table, new_table, width)
        )

    def add_similarity(diff: Column) -> Column:
        base_size = size(col("digests")[0])
        intersection_size = base_size - size(diff["removed"])
        union_size = base_size + size(diff["added"])
        return diff.withField(
            "likeness", coalesce(try_divide(intersection_size, union_size), lit(1.0))
        )

    attempts = sequence(lit(0), lit(_MAX_RESIZES))
    return aggregate(attempts, lit(None).cast(_DIFF_DDL), try_decode, add_similarity)


def _cell_struct(*values: Column) -> Column:
    return struct(*(value.alias(name) for name, value in zip(_CELL_FIELDS, values)))


def _cell_updates(signed_digests: Column, width: Column) -> Column:
    """Return three cell updates per digest: insertions if it is positive, deletions if negative."""

    def build_updates(signed_digest: Column) -> Column:
        digest = F.abs(signed_digest)
        sign = when(signed_digest > 0, 1).otherwise(-1)
        cells = (
            row * width + pmod(F.hash(lit(row), digest), width)
            for row in range(_NUM_HASHES)
        )
        return array(
            *(_cell_struct(cell, sign, digest, F.hash(digest)) for cell in cells)
        )

    return flatten(transform(signed_digests, build_updates))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and drop the cells that cancel to zero."""

    def merge_entries(a: Column, b: Column) -> Column:
        xor_sums = (a[name].bitwiseXOR(b[name]) for name in ("digests", "checks"))
        return _cell_struct(a["cell"], a["count"] + b["count"], *xor_sums)

    def sum_runs(sorted_entries: Column) -> Column:
        def mark_run_end(entry: Column, i: Column) -> Column:
            return when(
                entry["cell"] == get(sorted_entries, i + 1)["cell"], -1
            ).otherwise(i)

        def sum_run(run_ends: Column, end: Column, run_idx: Column) -> Column:
            start = coalesce(get(run_ends, run_idx - 1) + 1, lit(0))
            indices = sequence(start, end - 1)
            total = aggregate(
                indices,
                sorted_entries[end],
                lambda acc, i: merge_entries(acc, sorted_entries[i]),
            )
            return when(start == end, sorted_entries[end]).otherwise(total)

        return let(
            array_remove(transform(sorted_entries, mark_run_end), -1),
            lambda run_ends: transform(
                run_ends, lambda end, run_idx: sum_run(run_ends, end, run_idx)
            ),
        )

    cells = let(sort_array(entries), sum_runs)
    return F.filter(
        cells, lambda c: (c["count"] != 0) | (c["digests"] != 0) | (c["checks"] != 0)
    )


def _decode_pure_cells(cells: Column) -> Column:
    """Return the digests of pure (single-digest) cells, negated if the digest was subtracted."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (F.hash(cell["digests"]) == cell["checks"])

    pure_cells = F.filter(cells, is_pure)
    return array_distinct(
        transform(pure_cells, lambda cell: cell["digests"] * cell["count"])
    )
