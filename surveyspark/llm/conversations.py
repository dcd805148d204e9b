"""Repair of chat conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's
turn, or nothing. The turns are aligned with such role sequences of every feasible length.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.session import save_table

BLANK = " \t\n\v\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
LEGAL = ["su", "ua", "au"]


def judge_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns as (id, turn, place, role, text, initial, before, new_number, fault).

    place numbers a conversation's turns from 1, by turn (nulls first), then role and text. fault is the
    first that applies: `blank` without a visible character, `duplicate` of an earlier turn
    with the same role and text, `truncated` when the last visible character ends no sentence.
    initial is the role's first character, and before that of the turn before. new_number tells whether
    the turn before had another number. A null role or text counts as one space. A null id
    is a conversation of its own.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text")
    )
    in_order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("id", "role", "text").orderBy("place")
    visible = F.rtrim("text", F.lit(BLANK))
    rows = rows.withColumn("initial", F.substring("role", 1, 1))
    rows = rows.withColumns(
        {
            "place": F.row_number().over(in_order),
            "before": F.lag("initial").over(in_order),
            "new_number": ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)),
        }
    )
    fault = (
        F.when(visible == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("fault", fault)


def plan_repairs(judged: DataFrame) -> DataFrame:
    """One row per conversation of `judge_turns`: id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired.

    gaps counts the turn numbers missing between the first and the last; blank, duplicate and
    truncated count faults, and illegal the neighbours whose roles may not follow each other. audit
    lists the edits of the cheapest repair: K keeps a turn, R gives it the role user or assistant,
    D deletes it and I inserts an empty one; of equally cheap repairs, the first in ASCII order is taken.
    Blank and duplicate turns are always deleted. repaired lists the sound conversation's turns
    as (place, role), with a null place for inserted turns and a null role where the turn keeps its own.

    A conversation's texts stay in their rows; only a letter per turn comes together.
    """
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    ordered = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    illegal = F.col("before").isNotNull() & ~F.concat("before", "initial").isin(LEGAL)
    span = F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_number") & F.col("turn").isNotNull())
    shapes = judged.groupBy("id").agg(
        F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"),
        *faults,
        F.count_if(illegal).alias("illegal"),
        F.array_join(F.transform(ordered, lambda t: t["letter"]), "").alias("shape"),
    )
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in shapes.schema[:-1])
    repaired = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))

    def align(batches):
        for batch in batches:
            found = [repair(shape) for shape in batch.column("shape").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string()),
                 pa.array([f[2] for f in found], repaired)],
                names=[*batch.schema.names[:-1], "cost", "audit", "repaired"],
            )

    return shapes.mapInArrow(align, f"{kinds}, cost bigint, audit string, repaired array<struct<place:int,role:string>>")


def repaired_turns(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: id, position (from 0), role, text."""
    wanted = plans.select("id", F.posexplode("repaired").alias("position", "turn"))
    wanted = wanted.select(F.col("id").alias("of"), "position", F.col("turn.place").alias("at"), F.col("turn.role").alias("new_role"))
    same = F.col("of").eqNullSafe(F.col("id")) & (F.col("at") == F.col("place"))
    return wanted.join(judged.select("id", "place", "role", "text"), same, "left").select(
        F.col("of").alias("id"), "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_conversations(turns: DataFrame, **columns: str) -> tuple[DataFrame, DataFrame]:
    """(plans, turns): what `plan_repairs` finds for every conversation, and the turns after the repair.

    `columns` names the columns as `judge_turns` takes them; others are ignored. Repeated rows are
    duplicates. A conversation without a turn worth keeping has none afterwards, and an empty table
    gives empty results.
    """
    judged = save_table(judge_turns(turns, **columns), "judged-turns")
    plans = save_table(plan_repairs(judged), "repair-plans")
    return plans, repaired_turns(judged, plans)


@lru_cache(100_000)
def repair(shape: str) -> tuple[int, str, list[dict]]:
    """Cost, edits and turns of the cheapest repair of a conversation.

    `shape` has a letter per turn: the role's initial, `x` for other roles, a capital for a truncated
    turn, `-` for one that must go.
    """
    kept = shape.replace("-", "")
    cost, edits = _align(kept)
    audit, turns, place, steps = [], [], 0, iter(edits)
    step = next(steps, None)
    while place < len(shape) or step:
        if place < len(shape) and shape[place] == "-":
            audit.append("D")
            place += 1
            continue
        audit.append(step)
        place += step != "I"
        if step != "D":
            turns.append({"place": place if step != "I" else None, "role": step})
        step = next(steps, None)
    for left, turn in zip(range(len(turns), 0, -1), turns):
        turn["role"] = None if turn["role"] == "K" else _role(left)
    return cost + DELETE * shape.count("-"), "".join(audit), turns


def _role(left: int) -> str:
    """Role of the turn after which `left - 1` more follow."""
    return "assistant" if left % 2 else "user"


def _align(shape: str) -> tuple[int, str]:
    """Cheapest edits of `shape` into a sound sequence, over all of its lengths.

    Sound sequences of any length end alike, so one table holds the alignments with all of them:
    costs[i][k] is the cost of turning the turns from i into the last k roles. No more insertions
    or deletions than the cost of a known repair allows can be part of the best one, which bounds
    the band of the table that is filled.
    """
    n = len(shape)
    fit = lambda i, k: (0 if shape[i].lower() == _role(k)[0] else REROLE) + TRUNCATED * shape[i].isupper()
    in_place = lambda i: sum(fit(j, n + (n - i) % 2 - j) for j in range(i, n)) + INSERT * ((n - i) % 2)
    known = min(DELETE * n, in_place(0))
    if n > 1 and shape[0] in "sS":
        known = min(known, in_place(1) + TRUNCATED * shape[0].isupper())
    band = known // min(DELETE, INSERT)
    costs: list[dict[int, int]] = [{} for _ in range(n + 1)]
    far = 1 << 60
    for i in range(n, -1, -1):
        here, below = costs[i], costs[i + 1] if i < n else {}
        for k in range(max(0, n - i - band), n - i + band + 1):
            best = 0 if i == n and not k else far
            if i < n:
                best = DELETE + below.get(k, far)
                if k:
                    best = min(best, fit(i, k) + below.get(k - 1, far))
            if k:
                best = min(best, INSERT + here.get(k - 1, far))
            here[k] = best

    def trace(i: int, k: int) -> str:
        edits = []
        while i < n or k:
            rest = costs[i][k]
            if i < n and rest == DELETE + costs[i + 1].get(k, far):
                edits.append("D")
            elif k and rest == INSERT + costs[i].get(k - 1, far):
                edits.append("I")
            else:
                edits.append("K" if shape[i].lower() == _role(k)[0] else "R")
            i, k = i + (edits[-1] != "I"), k - (edits[-1] != "D")
        return "".join(edits)

    starts = [(cost, 0, k) for k, cost in costs[0].items() if k % 2 == 0]
    for i in range(n):
        if shape[i] in "sS" and DELETE * i <= known:
            own = DELETE * i + TRUNCATED * shape[i].isupper()
            starts += [(own + cost, i + 1, k) for k, cost in costs[i + 1].items() if k and k % 2 == 0]
    least = min(starts)[0]
    return least, min("D" * (i - 1) + "K" * (i > 0) + trace(i, k) for cost, i, k in starts if cost == least)
