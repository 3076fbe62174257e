"""Detect faults in chat conversations and repair their structure at minimum edit cost.

Turns are sorted using range partitioning and split into segments of bounded length, so one conversation can span many
tasks. Each segment of a multi-segment conversation is first summarised as a transition table over all possible cost
vectors and states. Composing these summaries gives each segment its exact boundary conditions, so segments can be
traced independently with the same result as tracing the whole conversation. Texts are shuffled only once, to join
them with their edits.
"""

import hashlib
import io
import itertools
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    instr,
    left,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from voxelmill.llm.repair_tables import (
    END,
    ROLE_INITIALS,
    MUST_DELETE,
    START,
    TRUNCATED,
    EditCosts,
    RepairTables,
)
from voxelmill.llm.tables import store
from voxelmill.llm.texts import (
    WORD_PATTERN,
    map_rows,
    python_values,
    slice_batches,
    document_text,
)
from voxelmill.session import cleanup_intermediate_tables

FAULTS = ("blank", "duplicate", "truncated")

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SORT_PREFIX_CHARS = 64


def repair(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 16_384
) -> DataFrame:
    """Compute the edits that repair the conversations in `turns`, which has columns `conv_id, turn, role, text`.

    Returns one row per input row, plus one per insertion. `position` orders the rows within a conversation. `edit` is
    K (keep), R (reassign the role), D (delete) or I (insert an empty turn). `role` and `text` are the values after the
    edit, and `cost` is the edit cost. The edits are the minimum-cost sequence that yields either an empty conversation
    or an optional system turn followed by user/assistant pairs. Ties are broken alphabetically. Roles are identified
    by their first letter.

    Input rows also have their `turn`, an `illegal` flag for an invalid role transition from the previous row, and the
    first matching `fault`: `blank` if the text has no words, `duplicate` if an earlier row has the same role and text,
    or `truncated` if the text does not end with `.`, `!` or `?`. Blank and duplicate rows, including repeated input
    rows, are always deleted.

    Rows are sorted by turn (nulls first), role, the first 64 characters of the text and the text's SHA-256. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Texts and conversations are
    processed in full regardless of length. Extra columns are ignored regardless of name. Empty input returns no rows.
    """
    tables = RepairTables(costs)
    normalised = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        make_valid_utf8(coalesce(col("role").cast("string"), lit(""))).alias("role"),
        document_text().alias("text"),
        monotonically_increasing_id().alias("number"),
    )
    with cleanup_intermediate_tables(turns.sparkSession):
        rows = store(
            normalised.withColumn("digest", unhex(sha2("text", 256))).withColumn(
                "fault", _detect_text_fault()
            ),
            "turns",
        )
        segments = store(
            _build_segments(_assign_positions(rows), segment_rows), "segments"
        )
        traced = map_rows(
            segments.join(
                _compute_segment_boundaries(segments, tables), "start", "left"
            ),
            ["start", "numbers", "faults"],
            ["symbols", "initials", "state", "previous", "after"],
            partial(_trace_segment, tables=tables),
            "edits array<string>, illegal array<boolean>",
        )
        exploded = traced.select(
            "start", posexplode(arrays_zip("numbers", "faults", "edits", "illegal"))
        )
        turn_edits = exploded.select(
            (col("start") + col("pos")).alias("place"), "col.*"
        )
        turn_edits = turn_edits.withColumnsRenamed(
            {"numbers": "number", "faults": "fault"}
        )
        return store(
            _explode_edits(
                rows.drop("fault", "digest").join(turn_edits, "number"), costs
            ),
            "repairs",
        )


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations from the output of `repair`, as `conv_id`, `position`, `role` and `text`."""
    return edits.where(col("edit") != "D").select("conv_id", "position", "role", "text")


def count_faults(edits: DataFrame) -> DataFrame:
    """Count each conversation's turn number `gaps`, faults by type and `illegal` rows, and sum its edit `cost`.

    Null turns are ignored when counting gaps. `gaps` is null if it overflows a 64-bit integer.
    """
    turn = col("turn").cast("decimal(21)")
    gaps = coalesce(F.max(turn) - F.min(turn) + 1 - count_distinct("turn"), lit(0))
    return edits.groupBy("conv_id").agg(
        gaps.try_cast("long").alias("gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )


def build_audit_trails(edits: DataFrame) -> DataFrame:
    """Return each conversation's edit sequence as `audit` and the hash of its `role:text` lines as `repaired_sha256`.

    SHA-256 cannot be merged from partial results, so each conversation is streamed through a single task, which
    buffers only the edit codes.
    """

    def build_trail(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        audit = io.StringIO()
        digest = hashlib.sha256()
        separator = b""
        for _, edit, line in rows:
            audit.write(edit)
            if line is not None:
                digest.update(separator + line)
                separator = b"\n"
        return conv_id, audit.getvalue(), digest.hexdigest()

    def build_partition_trails(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(*map(python_values, batch.columns))
        )
        schema = pa.schema(
            {
                "conv_id": pa.int64(),
                "audit": pa.string(),
                "repaired_sha256": pa.string(),
            }
        )
        for trails in itertools.batched(
            itertools.starmap(build_trail, itertools.groupby(rows, itemgetter(0))), 4096
        ):
            yield pa.record_batch(list(zip(*trails)), schema=schema)

    line = (
        when(col("edit") != "D", concat("role", lit(":"), "text"))
        .cast("binary")
        .alias("line")
    )
    lines = edits.select("conv_id", "position", "edit", line).repartition("conv_id")
    sorted_lines = lines.sortWithinPartitions("conv_id", "position").drop("position")
    return sorted_lines.mapInArrow(
        build_partition_trails, "conv_id long, audit string, repaired_sha256 string"
    )


def build_repair_report(edits: DataFrame, expected: DataFrame) -> DataFrame:
    """Combine `count_faults` and `build_audit_trails` into one row for each `conv_id` in `edits` or `expected`.

    A conversation with no rows gets zero counts, an empty audit and the digest of an empty string.
    """
    counts = count_faults(edits)
    trails = build_audit_trails(edits)
    expected_ids = expected.select(col("conv_id").cast("long"))
    combined = expected_ids.unionByName(counts, allowMissingColumns=True).unionByName(
        trails, allowMissingColumns=True
    )
    has_rows = F.max("cost").isNotNull()
    defaults = dict.fromkeys(counts.columns[1:], 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    agg_exprs = (
        when(has_rows, F.max(name)).otherwise(value).alias(name)
        for name, value in defaults.items()
    )
    return combined.groupBy("conv_id").agg(*agg_exprs)


def _detect_text_fault() -> Column:
    """Return an expression that classifies the text as `blank` or `truncated`, or null if it is neither."""
    text = col("text")
    last_char = right(rtrim(text, lit(" \t\n\x0b\x0c\r")), lit(1))
    return when(~text.rlike(WORD_PATTERN), "blank").when(
        ~last_char.isin(*".!?"), "truncated"
    )


def _assign_positions(turns: DataFrame) -> DataFrame:
    """Drop the text, sort the turns and assign a `place` that increases monotonically within each conversation."""
    sort_keys = ["conv_id", "turn", "role", "opening", "digest", "number"]
    projected = turns.withColumn("opening", left("text", lit(_SORT_PREFIX_CHARS))).drop(
        "text"
    )
    sorted_turns = projected.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return store(
        sorted_turns.withColumn("place", monotonically_increasing_id()).drop(
            "turn", "opening"
        ),
        "turn-order",
    )


def _build_segments(sorted_turns: DataFrame, segment_rows: int) -> DataFrame:
    """Group a conversation's consecutive turns into segments keyed by `start`, with a symbol and role initial per turn."""
    first_occurrences = sorted_turns.groupBy("conv_id", "role", "digest").agg(
        F.min("place").alias("place")
    )
    flagged = sorted_turns.join(
        first_occurrences.select("place", lit(True).alias("first")), "place", "left"
    )
    is_duplicate = col("first").isNull() & ~col("fault").eqNullSafe("blank")
    with_faults = flagged.withColumn(
        "fault", when(is_duplicate, "duplicate").otherwise(col("fault"))
    )

    initial = left("role", lit(1))
    initial = when(initial.isin(*ROLE_INITIALS), initial).otherwise("?")
    fault = col("fault")
    role_index = instr(lit(f"{ROLE_INITIALS}?"), initial) - 1
    symbol = (
        when(fault.isNull(), role_index)
        .when(fault == "truncated", role_index + TRUNCATED)
        .otherwise(MUST_DELETE)
    )
    row = struct(
        "place",
        "number",
        "fault",
        symbol.cast("string").alias("symbol"),
        initial.alias("initial"),
    )
    by_segment = with_faults.groupBy(
        "conv_id", col("place") - col("place") % segment_rows
    )
    return by_segment.agg(sort_array(collect_list(row)).alias("rows")).select(
        "conv_id",
        col("rows")[0]["place"].alias("start"),
        col("rows.number").alias("numbers"),
        col("rows.fault").alias("faults"),
        array_join("rows.symbol", "").alias("symbols"),
        array_join("rows.initial", "").alias("initials"),
    )


def _compute_segment_boundaries(segments: DataFrame, tables: RepairTables) -> DataFrame:
    """Compute the boundary conditions for each segment of a multi-segment conversation.

    These are the entry `state`, the `previous` turn's role initial and the cost vector `after` the segment.
    """

    def summarise_segment(symbols: str) -> tuple[bytes]:
        return (np.column_stack(tables.crossing(symbols)).astype(np.int32).tobytes(),)

    multi_segment_convs = (
        segments.groupBy(col("conv_id").alias("long_id"))
        .count()
        .where(col("count") > 1)
    )
    matched_segments = segments.join(
        multi_segment_convs, col("conv_id").eqNullSafe(col("long_id")), "left_semi"
    )
    passthrough_cols = ["conv_id", "start", right("initials", lit(1)).alias("last")]
    summaries = map_rows(
        matched_segments,
        passthrough_cols,
        ["symbols"],
        summarise_segment,
        "crossing binary",
    )
    return summaries.groupBy("conv_id").applyInArrow(
        _propagate_boundary_states,
        "start long, state long, previous string, after long",
    )


def _propagate_boundary_states(summaries: pa.Table) -> pa.Table:
    """Propagate the cost vector backward through a conversation's segments, then propagate the state forward."""
    summaries = summaries.sort_by("start")
    transitions = [
        np.frombuffer(row, np.int32).reshape(-1, 5)
        for row in summaries["crossing"].to_pylist()
    ]
    cost_vector_ids = list(
        itertools.accumulate(
            transitions[:0:-1],
            lambda after, transition: transition.item(after, 0),
            initial=END,
        )
    )[::-1]
    states = [START]
    for transition, after in zip(transitions[:-1], cost_vector_ids):
        states.append(transition.item(after, 1 + states[-1]))
    previous = ["", *summaries["last"].to_pylist()[:-1]]
    after = [*cost_vector_ids[:-1], None]
    return pa.table(
        {
            "start": summaries["start"],
            "state": states,
            "previous": previous,
            "after": after,
        }
    )


def _trace_segment(
    symbols: str,
    initials: str,
    state: int | None,
    previous: str | None,
    after: int | None,
    tables: RepairTables,
) -> tuple[list[str], list[bool]]:
    role_pairs = zip([previous, *initials], initials)
    illegal = [
        bool(prev_role) and prev_role + role not in _VALID_ROLE_TRANSITIONS
        for prev_role, role in role_pairs
    ]
    return tables.trace(symbols, state or START, after), illegal


def _explode_edits(turn_edits: DataFrame, costs: EditCosts) -> DataFrame:
    """Explode each turn into one row per edit: the turn's own edit and up to two insertions on either side."""
    steps = turn_edits.select(
        "*",
        posexplode(regexp_extract_all("edits", lit(".."), 0)).alias("step", "spelled"),
    )
    edit = left("spelled", lit(1))
    is_input_row = edit != "I"
    is_retained = edit.isin("K", "R")
    new_role = when(col("spelled").endswith("u"), "user").otherwise("assistant")
    base_cost = (
        when(edit == "R", costs.rerole)
        .when(edit == "D", costs.delete)
        .when(edit == "I", costs.insert)
    )
    cost = base_cost.otherwise(0) + when(
        is_retained & (col("fault") == "truncated"), costs.truncated
    ).otherwise(0)
    return steps.select(
        "conv_id",
        (col("place") * 8 + col("step")).alias("position"),
        edit.alias("edit"),
        when(edit.isin("I", "R"), new_role).otherwise(col("role")).alias("role"),
        when(is_input_row, col("text")).otherwise("").alias("text"),
        cost.cast("long").alias("cost"),
        *(
            when(is_input_row, col(name)).alias(name)
            for name in ("turn", "fault", "illegal")
        ),
    )
