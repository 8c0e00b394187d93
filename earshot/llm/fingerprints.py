"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs).

Each distinct paragraph's digest is added to one cell in each of a small sketch's three subtables.
Subtracting two sketches cancels the paragraphs common to both versions, regardless of their number.
Pure cells, which hold a single digest, are then peeled until none remain (Eppstein et al., 2011).
If peeling stalls, the difference is too large for that size and a larger sketch is tried.

All operations are row-level expressions of built-in functions, so there is no shuffle. A sketch is
stored as a sorted array of its non-empty cells, so its cost scales with the paragraph count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_SCHEMA = "array<struct<cell: int, count: int, digests: bigint, checks: int>>"

_DIGESTS_SCHEMA = "array<bigint>"
_NUM_HASHES = 3
_CELL_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 12
_MAX_PEEL_ROUNDS = 64


def paragraph_digests(text: Column | str) -> Column:
    """Return the 64-bit digests of a text's distinct paragraphs (trimmed, non-blank lines)."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.array_distinct(
        F.transform(F.array_remove(trimmed, ""), lambda line: F.xxhash64(line))
    )


def build_sketch(digests: Column | str, cells: Column | int) -> Column:
    """Build a ``SKETCH_SCHEMA`` sketch of size ``cells`` from distinct digests."""
    return _sum_by_cell(_entries(digests, 1, F.lit(cells)))


def serialize_sketch(sketch: Column | str) -> Column:
    """Serialize a sketch to a string that :func:`deserialize_sketch` can parse."""
    fields = ("cell", "count", "digests", "checks")
    cells = F.transform(
        sketch, lambda cell: F.concat_ws(":", *(cell[name] for name in fields))
    )
    return F.concat(F.lit("["), F.array_join(cells, " "), F.lit("]"))


def deserialize_sketch(serialized: Column | str) -> Column:
    """Parse a sketch from the output of :func:`serialize_sketch`."""
    cells = F.array_remove(F.split(F.btrim(serialized, F.lit("[]")), " "), "")
    cell_fields = F.transform(cells, lambda cell: F.split(cell, ":"))
    return F.transform(
        cell_fields, lambda fields: F.struct(*(fields[i] for i in range(4)))
    ).cast(SKETCH_SCHEMA)


def diff_sketches(old: Column | str, new: Column | str, cells: Column | int) -> Column:
    """Subtract two sketches of size ``cells`` and decode the difference by peeling.

    The result contains the sorted digests ``removed`` from the old version and ``added`` in the
    new one. ``complete`` is false if peeling did not finish, in which case those are partial.
    """
    cells = F.lit(cells)
    negated = F.transform(new, lambda cell: cell.withField("count", -cell["count"]))
    initial_state = _build_peel_state(
        _sum_by_cell(F.concat(old, negated)), F.array(), F.array(), F.lit(False)
    )

    def peel(state: Column, _: Column) -> Column:
        def cancel_digests(removed: Column, added: Column) -> Column:
            inverse_entries = F.concat(
                _entries(removed, -1, cells), _entries(added, 1, cells)
            )
            return _build_peel_state(
                _sum_by_cell(F.concat(state["table"], inverse_entries)),
                F.concat(state["removed"], removed),
                F.concat(state["added"], added),
                F.size(removed) + F.size(added) == 0,
            )

        pure_digests = F.array(
            _get_pure_cell_digests(state["table"], 1),
            _get_pure_cell_digests(state["table"], -1),
        )
        next_state = _let(
            pure_digests, lambda digests: cancel_digests(digests[0], digests[1])
        )
        return F.when(state["stuck"] | (F.size(state["table"]) == 0), state).otherwise(
            next_state
        )

    def build_result(state: Column) -> Column:
        return F.struct(
            F.sort_array(state["removed"]).alias("removed"),
            F.sort_array(state["added"]).alias("added"),
            (F.size(state["table"]) == 0).alias("complete"),
            cells.cast("long").alias("cells"),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEEL_ROUNDS)), initial_state, peel, build_result
    )


def build_fingerprint(text: Column | str, cells: int = 96) -> Column:
    """Build a full text's ``digests``, ``sketch`` and ``cells`` for :func:`compare_fingerprints`.

    The result is deterministic, and null text is treated as empty. Two stored sketches alone are
    usually enough to recover differences of up to about two thirds of ``cells`` paragraphs.
    """
    if cells < _NUM_HASHES:
        raise ValueError(f"a sketch needs at least {_NUM_HASHES} cells")
    return _let(
        paragraph_digests(text),
        lambda digests: F.struct(
            digests.alias("digests"),
            build_sketch(digests, cells).alias("sketch"),
            F.lit(cells).alias("cells"),
        ),
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Diff two fingerprints of the same size with :func:`diff_sketches` and add ``likeness``.

    If peeling fails, both sketches are rebuilt with four times the cells, for up to eleven retries;
    ``cells`` is the final size. ``likeness`` is the Jaccard similarity of the paragraph sets. It is
    1 if both are empty, and null if the last attempt is still not ``complete``.
    """

    def retry(diff: Column, _: Column) -> Column:
        cells = diff["cells"] * _CELL_GROWTH_FACTOR
        next_diff = diff_sketches(
            build_sketch(old["digests"], cells),
            build_sketch(new["digests"], cells),
            cells,
        )
        return F.when(diff["complete"], diff).otherwise(next_diff)

    def add_similarity(diff: Column) -> Column:
        old_count = F.size(old["digests"])
        jaccard = F.try_divide(
            old_count - F.size(diff["removed"]), old_count + F.size(diff["added"])
        )
        return diff.withField(
            "likeness", F.when(diff["complete"], F.coalesce(jaccard, F.lit(1.0)))
        )

    initial_diff = diff_sketches(old["sketch"], new["sketch"], old["cells"])
    return F.aggregate(
        F.sequence(F.lit(2), F.lit(_MAX_ATTEMPTS)), initial_diff, retry, add_similarity
    )


def with_changes(
    df: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "changes",
    cells: int = 96,
) -> DataFrame:
    """Add or replace ``output_col`` with :func:`compare_fingerprints` of two text columns.

    Rows are compared independently, so duplicate rows produce duplicate results.
    """
    fingerprints_df = df.withColumn(
        output_col,
        F.array(build_fingerprint(old_col, cells), build_fingerprint(new_col, cells)),
    )
    return fingerprints_df.withColumn(
        output_col, compare_fingerprints(F.col(output_col)[0], F.col(output_col)[1])
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _build_peel_state(
    sketch: Column, removed: Column, added: Column, is_stalled: Column
) -> Column:
    fields = f"table: {SKETCH_SCHEMA}, removed: {_DIGESTS_SCHEMA}, added: {_DIGESTS_SCHEMA}, stuck: boolean"
    return F.struct(sketch, removed, added, is_stalled).cast(f"struct<{fields}>")


def _entries(digests: Column | str, count: int, cells: Column) -> Column:
    """Build one cell entry per digest and hash function."""
    subtable_size = F.least(F.floor(cells / _NUM_HASHES), F.lit(1 << 29))

    def build_entry(digest: Column, hash_index: int) -> Column:
        cell = (
            F.pmod(F.xxhash64(digest, F.lit(hash_index)), subtable_size) * _NUM_HASHES
            + hash_index
        )
        return F.struct(
            cell.cast("int").alias("cell"),
            F.lit(count).alias("count"),
            digest.alias("digests"),
            F.hash(digest).alias("checks"),
        )

    entries_per_digest = F.transform(
        digests,
        lambda digest: F.array(*(build_entry(digest, i) for i in range(_NUM_HASHES))),
    )
    return F.flatten(entries_per_digest)


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell, dropping cells that cancel to zero."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        return F.struct(
            entry["cell"].alias("cell"),
            (acc["count"] + entry["count"]).alias("count"),
            acc["digests"].bitwiseXOR(entry["digests"]).alias("digests"),
            acc["checks"].bitwiseXOR(entry["checks"]).alias("checks"),
        )

    def sum_groups(sorted_entries: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.get(sorted_entries, index)["cell"].eqNullSafe(
                F.get(sorted_entries, index - 1)["cell"]
            )

        def sum_slice(start: Column, stop: Column) -> Column:
            zero_cell = F.array(F.struct(*[F.lit(0)] * 4)).cast(SKETCH_SCHEMA)[0]
            return F.aggregate(
                F.slice(sorted_entries, start + 1, stop - start), zero_cell, merge_entry
            )

        boundaries = F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_boundary)
        return _let(
            boundaries,
            lambda offsets: F.zip_with(
                offsets, F.slice(offsets, 2, F.size(offsets)), sum_slice
            ),
        )

    def is_nonzero(cell: Column) -> Column:
        return (cell["count"] != 0) | (cell["digests"] != 0) | (cell["checks"] != 0)

    return F.filter(_let(F.sort_array(entries), sum_groups), is_nonzero)


def _get_pure_cell_digests(sketch: Column, count: int) -> Column:
    """Return the digests in pure cells with the given ``count`` (1 for removed, -1 for added)."""
    pure_cells = F.filter(
        sketch, lambda c: (c["count"] == count) & (c["checks"] == F.hash(c["digests"]))
    )
    return F.array_distinct(pure_cells["digests"])
