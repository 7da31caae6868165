"""Recover speaker roles in raw chat transcripts and render canonical turns.

A transcript is a list of numbered lines.  A hidden Markov model has two states per
role, for the first line of a turn and for the lines that follow.  It observes
speaker markers (``User:``, ``[AI]``, ``Q:`` ...) and simple line features, and
the Viterbi path gives every line its role, also where markers are missing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.llm.sampling import hash_sample

ROLES = ("system", "user", "assistant")
SPEAKERS = {
    "system": "system|instructions|context",
    "user": "user|human|customer|question|q|student|me",
    "assistant": "assistant|ai|bot|answer|a|agent|model|tutor",
}

# A transcript is decoded in stretches of so many line numbers, so a very long one
# spreads over many tasks.  The states at the borders are those of the best path
# through the whole transcript.
STRETCH_LINES = 5_000
# Lines of one transcript that the model learns from.
OPENING_LINES = 1_000

_OPEN, _CLOSE = r"(?i)^\s*[\[(<*#]*\s*(?:", r")\s*(?:[\])>*]+\s*[:>-]?|[:>])\s*"


def marker(speakers: str) -> str:
    """Expression for a speaker name at the start of a line, bracketed or followed by a colon."""
    return f"{_OPEN}{speakers}{_CLOSE}"


def observation(text: Column) -> Column:
    """What the model sees of a line: the marked role if any, a closing question mark, and length."""
    marked = F.lit(0)
    for number, role in enumerate(ROLES, start=1):
        marked = F.when(text.rlike(marker(SPEAKERS[role])), number).otherwise(marked)
    asks = text.rlike(r"\?\s*$").cast("int")
    size = F.when(F.char_length(text) < 60, 0).when(F.char_length(text) < 300, 1).otherwise(2)
    return marked * 6 + asks * 3 + size


N_OBSERVATIONS = 24


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities; state 2r begins a turn of role r and state 2r + 1 continues it."""

    start: np.ndarray
    change: np.ndarray
    seen: np.ndarray

    def decode(self, observed: np.ndarray, before: int | None = None, last: int | None = None) -> np.ndarray:
        """The most likely states of consecutive lines, given the state before them and that of the last one, if known."""
        best = (self.start if before is None else self.change[before]) + self.seen[:, observed[0]]
        came_from = np.zeros((len(observed), len(best)), np.int8)
        for line in range(1, len(observed)):
            paths = best[:, None] + self.change
            came_from[line] = paths.argmax(axis=0)
            best = paths.max(axis=0) + self.seen[:, observed[line]]
        states = np.empty(len(observed), np.int64)
        states[-1] = best.argmax() if last is None else last
        for line in range(len(observed) - 1, 0, -1):
            states[line - 1] = came_from[line, states[line]]
        return states

    def summary(self, observed: np.ndarray, first: bool) -> tuple[np.ndarray, np.ndarray]:
        """For every state before these lines and every last state, the best path's score and its last line that begins a turn.

        Lines are counted from 0; -1 means that no turn begins.  The ``first`` lines of
        a transcript have no state before them, so all rows are alike.
        """
        states = np.arange(len(self.start))
        best = (np.tile(self.start, (len(states), 1)) if first else self.change) + self.seen[:, observed[0]]
        opened = np.tile(np.where((states % 2 == 0) | first, 0, -1), (len(states), 1))
        for line in range(1, len(observed)):
            paths = best[:, :, None] + self.change
            came_from = paths.argmax(axis=1)
            best = paths.max(axis=1) + self.seen[:, observed[line]]
            opened = np.where(states % 2 == 0, line, np.take_along_axis(opened, came_from, 1))
        return best, opened


def train(labelled: DataFrame, sample_lines: int = 50_000) -> RoleModel:
    """Count the model from lines with known ``role`` and ``begins`` (first line of its turn).

    At most ``sample_lines`` lines are used, from the openings of transcripts taken
    in a fixed random order.
    """
    known = labelled.where(F.col("role").isin(*ROLES) & (F.col("line_no") < OPENING_LINES)).select(
        "conv_id", "line_no", "role", "begins", observation(F.coalesce("text", F.lit(""))).alias("observed")
    )
    rows = hash_sample(known, "conv_id", sample_lines, "line_no").collect()
    states = 2 * len(ROLES)
    start, change, seen = np.full(states, 0.5), np.full((states, states), 0.5), np.full((states, N_OBSERVATIONS), 0.5)
    start[1::2] = 1e-6
    for role in range(len(ROLES)):
        # A line can only continue a turn of its own role.
        change[:, 2 * role + 1] = 1e-6
        change[2 * role : 2 * role + 2, 2 * role + 1] = 0.5
    before = None
    for row in rows:
        state = 2 * ROLES.index(row["role"]) + (not row["begins"])
        if before is None or before[0] != row["conv_id"]:
            start[state] += 1
        else:
            change[before[1], state] += 1
        seen[state, row["observed"]] += 1
        before = row["conv_id"], state
    return RoleModel(*(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (start, change, seen)))


def stretch_borders(rows: DataFrame, model: RoleModel) -> DataFrame:
    """conv_id and stretch of transcripts with several stretches, the states at the borders and the turn open before.

    ``before`` is the state of the line before the stretch (null for the first one),
    ``last`` that of its last line, and ``open_turn`` the number of the turn that it may continue.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    several = rows.groupBy("conv_id").agg(F.min("stretch").alias("first"), F.max("stretch").alias("end")).where("first < end")
    several = several.select(F.col("conv_id").alias("long_id"), "first")
    states = 2 * len(ROLES)

    def summarize(stretch: pa.Table) -> pa.Table:
        stretch = stretch.sort_by([("line_no", "ascending"), ("observed", "ascending")])
        number, first = stretch["line_no"].to_numpy(), stretch["first"][0] == stretch["stretch"][0]
        best, opened = model.summary(stretch["observed"].to_numpy(), first)
        turns = np.where(opened < 0, -1, number[opened])
        return pa.table(
            [stretch["conv_id"][:1], stretch["stretch"][:1], pa.array([best.ravel().tolist()]), pa.array([turns.ravel().tolist()]), pa.array((opened >= 0).reshape(1, -1).tolist())],
            names=["conv_id", "stretch", "best", "turns", "opens"],
        )

    def connect(stretches: pa.Table) -> pa.Table:
        """The best path over all stretches of one transcript, traced back from its end."""
        stretches = stretches.sort_by("stretch")
        best, turns, opens = (np.array(stretches[name].to_pylist()).reshape(-1, states, states) for name in ("best", "turns", "opens"))
        score, came_from = best[0][0], np.zeros((len(best), states), np.int64)
        for i in range(1, len(best)):
            paths = score[:, None] + best[i]
            came_from[i], score = paths.argmax(axis=0), paths.max(axis=0)
        last = np.empty(len(best), np.int64)
        last[-1] = score.argmax()
        for i in range(len(best) - 1, 0, -1):
            last[i - 1] = came_from[i, last[i]]
        before = [None, *last[:-1].tolist()]
        open_turn = [None]
        for i in range(len(best) - 1):
            path = i, before[i] or 0, last[i]
            open_turn.append(int(turns[path]) if opens[path] else open_turn[-1])
        return pa.table(
            [stretches["conv_id"], stretches["stretch"], pa.array(before, pa.int64()), pa.array(last), pa.array(open_turn, pa.int64())],
            names=["conv_id", "stretch", "before", "last", "open_turn"],
        )

    return (
        rows.select("conv_id", "stretch", "line_no", "observed")
        .join(several, F.col("conv_id").eqNullSafe(F.col("long_id")))
        .drop("long_id")
        .groupBy("conv_id", "stretch")
        .applyInArrow(summarize, f"conv_id {kind}, stretch long, best array<double>, turns array<long>, opens array<boolean>")
        .groupBy("conv_id")
        .applyInArrow(connect, f"conv_id {kind}, stretch long, before long, last long, open_turn long")
    )


def parse_lines(lines: DataFrame, model: RoleModel) -> DataFrame:
    """conv_id, line_no, turn (number of its first line), role and text without the marker.

    ``lines`` has ``conv_id``, ``line_no`` counting up from 0, and ``text``; a
    null text is an empty line.  Lines without a number have no place in a
    transcript and are left out; lines that share one follow each other.  Only a
    line that begins a turn loses its marker, and only one that names the turn's role.
    """
    session.ship_package(lines.sparkSession)
    session.checkpoint_dir(lines.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = lines.where("line_no is not null").select(
        "conv_id",
        F.col("line_no").cast("long").alias("line_no"),
        text.alias("text"),
        observation(text).alias("observed"),
        F.floor(F.col("line_no") / STRETCH_LINES).cast("long").alias("stretch"),
    ).checkpoint()

    def decode(stretch: pa.Table, border: pa.Table) -> pa.Table:
        stretch = stretch.sort_by([("line_no", "ascending"), ("observed", "ascending"), ("text", "ascending")])
        known = border.to_pylist()[0] if border.num_rows else {"before": None, "last": None, "open_turn": None}
        states = model.decode(stretch["observed"].to_numpy(), known["before"], known["last"])
        number, places = stretch["line_no"].to_numpy(), np.arange(len(states))
        begins = states % 2 == 0
        opened = np.maximum.accumulate(np.where(begins, places, -1 if known["before"] is not None else 0))
        turn = np.where(opened < 0, known["open_turn"] or 0, number[opened])
        role = pa.array(np.array(ROLES)[states // 2])
        return pa.table(
            [stretch["conv_id"], stretch["line_no"], pa.array(turn), role, stretch["text"], pa.array(begins)],
            names=["conv_id", "line_no", "turn", "role", "text", "begins"],
        )

    kind = lines.schema["conv_id"].dataType.simpleString()
    decoded = (
        rows.groupBy("conv_id", "stretch")
        .cogroup(stretch_borders(rows, model).groupBy("conv_id", "stretch"))
        .applyInArrow(decode, f"conv_id {kind}, line_no long, turn long, role string, text string, begins boolean")
    )
    bare = F.col("text")
    for role in ROLES:
        bare = F.when(F.col("begins") & (F.col("role") == role), F.regexp_replace("text", marker(SPEAKERS[role]), "")).otherwise(bare)
    return decoded.select("conv_id", "line_no", "turn", "role", bare.alias("text"))


def parse_transcripts(lines: DataFrame, model: RoleModel) -> DataFrame:
    """One row per turn: conv_id, turn, role, text and its canonical rendering."""
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    turns = parse_lines(lines, model).groupBy("conv_id", "turn", "role").agg(in_order.alias("lines"))
    text = F.array_join("lines.text", "\n")
    return turns.select("conv_id", "turn", "role", text.alias("text")).withColumn(
        "rendered", F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    )
