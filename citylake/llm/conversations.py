"""Repair conversations with blank, duplicate, truncated or missing turns, or incorrect roles.

Turns are repaired in bounded-length *chunks*, identified by the ``piece`` column. Nearly every
conversation fits in one chunk. Longer ones are globally sorted and split, and each chunk computes
its transition cost between every pair of grammar states. The states at the chunk boundaries are
selected from those summaries alone, and the chunks are then repaired in parallel like any others.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm import arrays
from citylake.llm.columns import salted_join_lookup
from citylake.llm.edit_paths import (
    EDIT_CODES,
    SOUND,
    TRUNCATED,
    UNWANTED,
    RoleGrammar,
    EditLattice,
)
from citylake.operators.frames import with_columns_no_pushdown
from citylake.sources.paths import release, stored

TURNS_PER_CHUNK = 512

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_TURNS_PER_BATCH = 1 << 16
_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_TURN_HEADER_TYPE = "struct<turn: long, initial: string>"
_TRANSITION_COSTS_TYPE = "array<struct<cost: double, rank: long>>"
_SOLUTION_SCHEMA = "cost long, steps array<struct<edit: string, at: int, role: string>>"


def repair_conversations(
    turns: DataFrame,
    grammar: RoleGrammar = RoleGrammar(),
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Apply minimum-cost repairs to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn is flagged with the first fault that applies: ``blank``, ``duplicate`` (same role and
    text as an earlier turn) or ``truncated`` (no sentence terminator at the end). Blank and
    duplicate turns must be deleted; retaining a truncated turn incurs a penalty. Cost ties are
    broken by the ASCII order of ``audit``, which encodes the Delete, Insert, Keep and Rerole edits
    by their initials. ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent turns
    with an invalid role transition.

    Returns one row per chunk with those counts, the ``cost`` and the repaired ``turns``. The chunk
    ID, ``piece``, is null for an unsplit conversation. Use ``explode_repaired_turns`` and
    ``build_conversation_reports`` to combine chunks. The maximum chunk size, ``piece_turns``,
    affects neither the cost nor the audit.

    Turns are ordered by number, role and text, nulls first. A null text is blank, a null role is
    never valid, a repeated row is a duplicate, and rows with a null ID form one conversation.
    Texts are never truncated. Other columns are dropped, and empty input produces empty output.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long"), "role", "text")
    conv_key = F.struct("conv_id")
    turn_counts = turns.groupBy(conv_key.alias("key")).count()
    long_convs = stored(turn_counts.filter(F.col("count") > piece_turns))
    if long_convs.isEmpty():
        return _repair_chunks(_build_single_chunks(turns, grammar), grammar)

    flagged = salted_join_lookup(
        turns, conv_key, long_convs, lambda size: {"is_long": size.isNotNull()}
    )
    single_chunks = _build_single_chunks(flagged.filter(~F.col("is_long")), grammar)
    split_chunks = _split_into_chunks(flagged.filter("is_long"), grammar, piece_turns)
    return _repair_chunks(single_chunks, grammar).unionByName(
        _repair_chunks(split_chunks, grammar)
    )


def explode_repaired_turns(chunks: DataFrame) -> DataFrame:
    """Return one row per repaired ``turn`` (0-based), with its ``role``, ``text`` and ``edit``."""
    single_chunks = chunks.filter(F.isnull("piece"))
    split_chunks = chunks.filter(F.isnotnull("piece"))
    chunk_sizes = split_chunks.select("conv_id", "piece", F.size("turns").alias("size"))
    turn_offset = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("piece")
    ) - F.col("size")
    return (
        split_chunks.join(
            chunk_sizes.select("piece", turn_offset.alias("earlier")), "piece"
        )
        .unionByName(single_chunks.withColumn("earlier", F.lit(0)))
        .select("conv_id", "earlier", F.posexplode("turns").alias("place", "own"))
        .select("conv_id", (F.col("earlier") + F.col("place")).alias("turn"), "own.*")
    )


def build_conversation_reports(chunks: DataFrame) -> DataFrame:
    """Return each conversation's ``COUNT_COLUMNS``, ``audit`` and SHA-256 of its ``role:text`` lines.

    Hashing is sequential, so all chunks of a long conversation are streamed through a single task.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    serialized = chunks.withColumn("turns", F.array_join(lines, "\n").cast("binary"))
    reports = serialized.filter(F.isnull("piece")).select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("turns", 256).alias("repaired_sha256"),
    )
    split_chunks = serialized.filter(F.isnotnull("piece")).repartition("conv_id")
    sorted_chunks = split_chunks.sortWithinPartitions("conv_id", "piece")
    return reports.unionByName(
        sorted_chunks.mapInArrow(_merge_chunk_reports, reports.schema.toNullable())
    )


def _build_single_chunks(turns: DataFrame, grammar: RoleGrammar) -> DataFrame:
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    turn_cols = {
        "place": F.lit(None).cast("long"),
        "part": F.lit(0),
        "is_seen": is_duplicate,
    }
    # A literal ``piece`` lets the optimizer prune this branch when a query only needs split chunks.
    chunk_cols = {
        "piece": turn_cols["place"],
        "previous": F.lit(None).cast(_TURN_HEADER_TYPE),
    }
    state_cols = {"entry": F.lit(0), "exit": F.lit(grammar.states)}
    return _collect_turns(
        turns.repartition("conv_id").withColumns(turn_cols)
    ).withColumns(chunk_cols | state_cols)


def _split_into_chunks(
    turns: DataFrame, grammar: RoleGrammar, piece_turns: int
) -> DataFrame:
    """Split conversations into chunks with ``entry``/``exit`` states and the ``previous`` turn header."""
    # The last sort key lets even identical rows be split across partitions. Materializing the row
    # positions keeps them stable.
    sorted_turns = turns.withColumn("place", F.spark_partition_id()).orderBy(
        "conv_id", "turn", "role", "text", "place"
    )
    indexed = stored(sorted_turns.withColumn("place", F.monotonically_increasing_id()))
    duplicate_groups = indexed.groupBy("conv_id", "role", F.sha2("text", 256))
    first_seen = duplicate_groups.agg(F.min("place").alias("place"))
    turn_cols = {
        "part": F.expr(f"place DIV {piece_turns}"),
        "is_seen": F.isnull("is_first"),
    }
    flagged = indexed.join(
        first_seen.select("place", F.lit(True).alias("is_first")), "place", "left"
    )
    chunks = stored(_collect_turns(flagged.withColumns(turn_cols)))
    release(indexed)

    cost_fn = partial(_compute_transition_costs, grammar)
    batch_size = _TURNS_PER_BATCH // grammar.states
    transition_costs = arrays.map_texts(
        _codes(grammar), cost_fn, _TRANSITION_COSTS_TYPE, batch_size
    )
    last_header = F.element_at("turns.head", -1).alias("last")
    summaries = chunks.select(
        "conv_id", "piece", last_header, transition_costs.alias("crossings")
    )
    boundary_states = summaries.groupBy("conv_id").applyInArrow(
        lambda group: _select_boundary_states(group, grammar.states),
        f"piece long, entry int, exit int, previous {_TURN_HEADER_TYPE}",
    )
    return chunks.join(stored(boundary_states), "piece")


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect sorted ``turns`` per conversation ``part``, using the first row position as ``piece``."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(F.coalesce(last_char, F.lit("")) == "", "blank")
        .when(F.col("is_seen"), "duplicate")
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    header = F.struct(
        "turn", F.coalesce(F.left("role", F.lit(1)), F.lit("")).alias("initial")
    )
    turn = F.struct(
        header.alias("head"), "role", "text", "is_seen", fault.alias("fault")
    )
    sorted_turns = F.sort_array(F.collect_list(turn)).alias("turns")
    return turns.groupBy("conv_id", "part").agg(
        F.min("place").alias("piece"), sorted_turns
    )


def _codes(grammar: RoleGrammar) -> Column:
    """Encode each turn's role and condition as one character, which is all the solver needs."""
    initials = F.lit([role[0] for role in grammar.roles])

    def encode_turn(turn: Column) -> Column:
        fault = turn["fault"]
        condition = F.when(fault.isNull(), SOUND).when(fault == "truncated", TRUNCATED)
        role_id = F.array_position(initials, turn["head"]["initial"])
        return F.char(3 * role_id + condition.otherwise(UNWANTED))

    return F.array_join(F.transform("turns", encode_turn), "")


def _repair_chunks(chunks: DataFrame, grammar: RoleGrammar) -> DataFrame:
    def count_if(values: Column | str, predicate) -> Column:
        return F.size(F.filter(values, predicate)).cast("long")

    def gap_size(curr: Column, prev: Column) -> Column:
        return F.greatest(F.try_subtract(curr["turn"], prev["turn"]) - 1, F.lit(0))

    def apply_edit(step: Column) -> Column:
        edit = step["edit"]
        turn = F.get("turns", step["at"])
        role = F.when(edit == "K", turn["role"]).otherwise(step["role"])
        text = F.when(edit == "I", "").otherwise(turn["text"])
        return F.struct(role.alias("role"), text.alias("text"), edit.alias("edit"))

    zip_with_prev = partial(
        F.zip_with, "turns.head", F.array_prepend("turns.head", F.col("previous"))
    )
    role_pairs = zip_with_prev(
        lambda curr, prev: F.concat(prev["initial"], curr["initial"])
    )
    gaps = F.aggregate(
        zip_with_prev(gap_size), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    problem = F.concat(F.char("entry"), F.char("exit"), _codes(grammar))
    solution = arrays.map_texts(
        problem, partial(_solve_edit_paths, grammar), _SOLUTION_SCHEMA, _TURNS_PER_BATCH
    )
    retained_steps = F.filter("solution.steps", lambda step: step["edit"] != "D")
    return with_columns_no_pushdown(chunks, solution=solution).select(
        "conv_id",
        "piece",
        gaps.alias("gaps"),
        *[
            count_if("turns.fault", lambda x: x == fault).alias(fault)
            for fault in FAULT_TYPES
        ],
        count_if(role_pairs, lambda pair: ~pair.isin(grammar.legal_pairs)).alias(
            "illegal"
        ),
        "solution.cost",
        F.array_join("solution.steps.edit", "").alias("audit"),
        F.transform(retained_steps, apply_edit).alias("turns"),
    )


def _solve_edit_paths(grammar: RoleGrammar, problems: list[bytes]) -> pa.Array:
    """Find the minimum-cost edit path for each problem, breaking ties by audit order.

    Each problem is encoded as an entry state byte, an exit state byte and the turn codes.
    """
    entry_states = np.array([problem[0] for problem in problems])
    lattice = EditLattice(
        grammar,
        [problem[2:] for problem in problems],
        [problem[1] for problem in problems],
    )
    costs = lattice.costs[np.arange(len(problems)), entry_states]
    if np.isinf(costs).any():
        raise ValueError("The grammar has no final state that edits can reach.")
    problem_idx, edits, turn_idx, role_idx = lattice.least_paths(entry_states)
    fields = (
        pa.array([*EDIT_CODES]).take(edits),
        turn_idx.astype("i4"),
        pa.array(grammar.roles).take(role_idx),
    )
    steps = pa.StructArray.from_arrays(fields, ["edit", "at", "role"])
    paths = arrays.to_list_array(
        steps, np.bincount(problem_idx, minlength=len(problems))
    )
    return pa.StructArray.from_arrays(
        [costs.astype(np.int64), paths], ["cost", "steps"]
    )


def _compute_transition_costs(grammar: RoleGrammar, runs: list[bytes]) -> pa.Array:
    """Return each run's costs and audit ranks as a flattened (exit state, entry state) matrix."""
    exit_states = range(grammar.states + 1)
    lattice = EditLattice(
        grammar, [run for run in runs for _ in exit_states], [*exit_states] * len(runs)
    )
    fields = lattice.costs.ravel(), lattice.ranks.ravel()
    transitions = pa.StructArray.from_arrays(fields, ["cost", "rank"])
    return arrays.to_list_array(
        transitions, [len(exit_states) * grammar.states] * len(runs)
    )


def _select_boundary_states(summaries: pa.Table, num_states: int) -> pa.Table:
    """Select each chunk's exit state by total cost, then audit order, in a backward pass.

    Every audit of a chunk ends with its last turn, so none is a prefix of another. Full audits can
    therefore be compared by their per-chunk ranks.
    """
    summaries = summaries.sort_by("piece")
    transitions = summaries["crossings"].combine_chunks().flatten().flatten()
    costs, ranks = (
        field.to_numpy().reshape(-1, num_states + 1, num_states)
        for field in transitions
    )
    suffix_scores, best_exits = [(math.inf, 0)] * num_states + [(0, 0)], []
    for cost, rank in zip(costs[::-1], ranks[::-1]):
        best = [
            min(
                (cost[dst, src] + score[0], rank[dst, src], score[1], dst)
                for dst, score in enumerate(suffix_scores)
            )
            for src in range(num_states)
        ]
        audit_keys = sorted(choice[1:3] for choice in best)
        suffix_scores = [(choice[0], audit_keys.index(choice[1:3])) for choice in best]
        best_exits.append([choice[3] for choice in best])

    path = [0]
    for exit_by_entry in reversed(best_exits):
        path.append(exit_by_entry[path[-1]])
    prev_headers = summaries["last"].take(
        pa.array([None, *range(len(summaries) - 1)], pa.int64())
    )
    state_cols = {
        "entry": pa.array(path[:-1], pa.int32()),
        "exit": pa.array(path[1:], pa.int32()),
    }
    return pa.table(
        {"piece": summaries["piece"], **state_cols, "previous": prev_headers}
    )


def _merge_chunk_reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keyed_chunks = (
        pair for batch in batches for pair in zip(batch["conv_id"], batch.to_pylist())
    )
    for conv_id, group in groupby(keyed_chunks, itemgetter(0)):
        counts, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for _, chunk in group:
            counts = {name: count + chunk[name] for name, count in counts.items()}
            audits.append(chunk["audit"])
            if chunk["turns"]:
                digest.update(separator + chunk["turns"])
                separator = b"\n"
        report = {
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        columns = {name: [value] for name, value in report.items()}
        yield pa.record_batch({"conv_id": pa.repeat(conv_id, 1), **columns})
