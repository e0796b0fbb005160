"""Repair of conversations: the cheapest edits after which the roles form a proper dialogue.

A dialogue is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Turns may be kept, given the role user or assistant, or deleted, and
empty turns may be inserted.  Blank and repeated turns must go; keeping a turn that
breaks off in the middle of a sentence costs extra.

The parser is a generalised LR parser over this grammar.  It follows all stacks at once
in one graph: a pair is reduced as soon as it is complete, so stacks differ in their top
only, and equal tops are merged, keeping the least (cost, audit).  It reads the turns from
the last to the first: from one top every edit leads to one next top, so of two audits of
equal cost the one with the smaller first letter is the smaller one.

Long conversations are spread over many tasks.  Only one letter per turn comes together,
as in the audit that is returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.session import checkpointed

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, BROKEN_OFF = 4, 3, 3, 3

#: Tops of the stack: nothing read, a system turn, a user turn, a complete pair.
START, SYSTEM, USER, PAIR = range(4)
#: The top after reading a role, by its initial.
SHIFTS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIR, (PAIR, "u"): USER}
#: The only role that may be put in at each top, and the top after it.
PUT_IN = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", PAIR), PAIR: ("u", USER)}

#: A turn is one letter: its initial (any other: x) and its fault, in this order.
INITIALS, FAULTS = "suax", ("none", "blank", "duplicate", "truncated")
LEGAL = {"su", "ua", "au"}


def with_inserts(best: list[tuple[int, str]]) -> tuple[tuple[int, str], ...]:
    """The least (cost, edit) from each top, when turns may be inserted first."""
    for _ in best:
        best = [min(option, (INSERT + best[PUT_IN[top][1]][0], "I")) for top, option in enumerate(best)]
    return tuple(best)


#: After the last turn: a dialogue may end at the start or after a pair.
END = with_inserts([(0, ""), (99, ""), (99, ""), (0, "")])


@cache
def parse_turn(letter: str, after: tuple[tuple[int, str], ...]) -> tuple[int, tuple[tuple[int, str], ...]]:
    """The least (cost, edit) from each top before a turn, given those after it.

    Costs are relative to the returned cost, so that few different stacks occur.
    """
    initial, fault = INITIALS[(ord(letter) - 97) // 4], FAULTS[(ord(letter) - 97) % 4]
    best = []
    for top in range(4):
        options = [(DELETE + after[top][0], "D")]
        if fault in ("none", "truncated"):
            extra = BROKEN_OFF if fault == "truncated" else 0
            options.append((REROLE + extra + after[PUT_IN[top][1]][0], "R"))
            if (top, initial) in SHIFTS:
                options.append((extra + after[SHIFTS[top, initial]][0], "K"))
        best.append(min(options))
    best = with_inserts(best)
    least = min(cost for cost, _ in best)
    return least, tuple((cost - least, edit) for cost, edit in best)


def repair_letters(letters: str) -> tuple[int, list[str]]:
    """The cost, and for each turn its edit after those of turns inserted before it; the last item follows all turns.

    New roles show in the case of the letter: R and I give user, r and i assistant.
    """
    total, stacks = 0, [END]
    for letter in reversed(letters):
        least, stack = parse_turn(letter, stacks[-1])
        total += least
        stacks.append(stack)
    total += stacks[-1][START][0]
    top, edits = START, []
    for i, stack in enumerate(reversed(stacks)):
        done = ""
        while stack[top][1] == "I":
            role, top = PUT_IN[top]
            done += "I" if role == "u" else "i"
        if i < len(letters):
            edit = stack[top][1]
            if edit == "R":
                role, top = PUT_IN[top]
                edit = "R" if role == "u" else "r"
            elif edit == "K":
                top = SHIFTS[top, INITIALS[(ord(letters[i]) - 97) // 4]]
            done += edit
        edits.append(done)
    return total, edits


def find_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, mark, line and letter of every turn; ``mark`` tells role and text apart within a conversation."""
    said = F.rtrim("text", F.lit(SPACE))
    initial = F.position(F.substring("role", 1, 1), F.lit("sua"))  # 0: another one
    initial = F.when((F.length("role") > 0) & (initial > 0), initial - 1).otherwise(3)
    own = F.when(F.coalesce(F.length(said), F.lit(0)) == 0, 1).when(F.substring(said, -1, 1).isin(*".!?"), 0).otherwise(3)
    rows = checkpointed(turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("mark"), F.monotonically_increasing_id().alias("line"),
                                     initial.alias("initial"), own.alias("own")))
    first = rows.groupBy("conv_id", "mark").agg(F.min(F.struct("turn", "line"))["line"].alias("first"), F.count("*").alias("copies")).where("copies > 1")
    fault = F.when((F.col("own") != 1) & (F.col("line") != F.col("first")), 2).otherwise(F.col("own"))
    return rows.join(first, ["conv_id", "mark"], "left").select("conv_id", "turn", "mark", "line", F.char(97 + 4 * F.col("initial") + fault).alias("letter"))


def join_letters(faults: DataFrame) -> DataFrame:
    """Runs of turns: conv_id, place, letters and marks; a conversation is its runs in the order of ``place``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            groups = rows.groupby("conv_id", sort=False)
            yield pd.DataFrame({"place": groups["place"].first(), "letters": groups["letter"].agg("".join), "marks": groups["mark"].agg(list)}).reset_index()

    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("mark"), F.asc("line")]
    placed = faults.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", F.monotonically_increasing_id().alias("place"), "letter", "mark")
    return checkpointed(placed.mapInPandas(run, "conv_id long, place long, letters string, marks array<long>"))


def repair_runs(runs: DataFrame) -> DataFrame:
    """For each run its edits, one letter each, and the position of the first one in the audit."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for conv, places, parts in zip(rows["conv_id"], rows["places"], rows["parts"], strict=True):
                edits, turn, position = repair_letters("".join(parts))[1], 0, 0
                for k, (place, part) in enumerate(zip(places, parts, strict=True)):
                    done = "".join(edits[turn : turn + len(part)]) + (edits[-1] if k == len(parts) - 1 else "")
                    out.append((conv, place, position, done))
                    turn, position = turn + len(part), position + len(done)
            yield pd.DataFrame(out, columns=["conv_id", "place", "position", "edits"])

    whole = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "letters"))).alias("runs"))
    return whole.select("conv_id", F.col("runs.place").alias("places"), F.col("runs.letters").alias("parts")).mapInPandas(
        run, "conv_id long, place long, position long, edits string")


def list_edits(runs: DataFrame) -> DataFrame:
    """conv_id, position, letter and mark of every edit; inserted and deleted turns have no mark."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            length = rows["edits"].str.len().to_numpy(np.int64)
            letters = np.array(list("".join(rows["edits"])), object)
            read = ~np.isin(letters.astype(str), ["I", "i"])
            marks = pd.Series(pd.NA, range(len(letters)), "Int64")
            marks[read] = np.concatenate([*rows["marks"], np.array([], np.int64)])
            marks[letters == "D"] = pd.NA
            begin = np.repeat(rows["position"].to_numpy() - length.cumsum() + length, length)
            yield pd.DataFrame({"conv_id": np.repeat(rows["conv_id"].to_numpy(), length), "position": begin + np.arange(len(letters)), "letter": letters, "mark": marks})

    return repair_runs(runs).join(runs.select("conv_id", "place", "marks"), ["conv_id", "place"]).mapInPandas(run, "conv_id long, position long, letter string, mark long")


def apply_edits(edits: DataFrame, turns: DataFrame) -> DataFrame:
    """The edits with the role and text that each leaves."""
    texts = turns.select("conv_id", F.xxhash64("role", "text").alias("mark"), F.col("role").alias("old"), "text").dropDuplicates(["conv_id", "mark"])
    kind = F.upper("letter")
    role = F.when(F.col("letter") == "K", F.col("old")).when(F.col("letter").isin("R", "I"), "user").when(F.col("letter").isin("r", "i"), "assistant")
    name = F.when(kind == "K", "keep").when(kind == "R", "rerole").when(kind == "D", "delete").otherwise("insert")
    return edits.join(texts, ["conv_id", "mark"], "left").select(
        "conv_id", "position", name.alias("edit"), role.alias("role"), F.when(kind == "I", "").otherwise(F.col("text")).alias("text"))


def typed(turns: DataFrame) -> DataFrame:
    """The columns that are read, without NULL roles and texts, of turns that belong to a conversation."""
    one_space = lambda name: F.coalesce(turns[name].cast("string"), F.lit(" ")).alias(name)
    return turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"), one_space("role"), one_space("text")).where("conv_id is not null")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, position (from 0), edit (keep, rerole, delete or insert), role and text;
    those that are not deleted are the repaired conversation, in the order of ``position``.
    Turns follow their number, those without one first; a NULL role or text counts as one
    space.  Turns of equal number are ordered by a hash of role and text, copies side by side.
    Turns without a conv_id are left out.
    """
    turns = typed(turns)
    return apply_edits(list_edits(join_letters(find_faults(turns))), turns)


def count_faults(runs: DataFrame) -> DataFrame:
    """conv_id, cost and the number of blank, duplicate, truncated turns and illegal neighbours."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for conv, parts in zip(rows["conv_id"], rows["parts"], strict=True):
                letters = "".join(parts)
                codes = np.frombuffer(letters.encode(), np.uint8) - 97
                initials = "".join(INITIALS[c // 4] for c in codes)
                faults = np.bincount(codes % 4, minlength=4)
                out.append((conv, *faults[1:], sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), repair_letters(letters)[0]))
            yield pd.DataFrame(out, columns=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost"])

    whole = runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "letters")))["letters"].alias("parts"))
    return whole.mapInPandas(run, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long")


def digest(repaired: DataFrame) -> DataFrame:
    """conv_id, audit (the initials of its edits) and repaired_sha256 of ``role:text`` lines, reading each conversation as a stream."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, audit, sha, kept = None, [], hashlib.sha256(), False
        for rows in batches:
            out = []
            for row in rows.itertuples(index=False):
                if row.conv_id != conv:
                    if conv is not None:
                        out.append((conv, "".join(audit), sha.hexdigest()))
                    conv, audit, sha, kept = row.conv_id, [], hashlib.sha256(), False
                audit.append(row.edit[0].upper())
                if row.edit != "delete":
                    sha.update(f"{chr(10) if kept else ''}{row.role}:{row.text}".encode())
                    kept = True
            yield pd.DataFrame(out, columns=["conv_id", "audit", "repaired_sha256"])
        if conv is not None:
            yield pd.DataFrame([(conv, "".join(audit), sha.hexdigest())], columns=["conv_id", "audit", "repaired_sha256"])

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInPandas(run, "conv_id long, audit string, repaired_sha256 string")


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, the cost of its repair, the audit and a hash of the result.

    ``gaps`` counts the numbers missing between the first and the last turn.  Each turn counts
    by its first fault: blank, duplicate (same role and text as an earlier turn) or truncated
    (does not end in a full stop, exclamation or question mark).  ``illegal`` counts neighbours
    other than system-user, user-assistant and assistant-user.
    """
    turns = typed(turns)
    runs = join_letters(find_faults(turns))
    gaps = turns.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return (gaps.join(count_faults(runs), "conv_id").join(digest(apply_edits(list_edits(runs), turns)), "conv_id")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
