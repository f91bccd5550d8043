"""Cheapest repair of conversations whose turns are damaged or out of order.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in pairs.  Each turn is kept, given another role or deleted, and
empty turns may be inserted.  The edits are found by iterative-deepening A*: a
depth-first search that tries edits in the order of their letters (D, I, K, R) and
gives up beyond a bound on the cost, which rises until a path is accepted.  The
first accepted path is the cheapest one, and the first in letter order among equals.

Long conversations are searched in parts.  A part's edits only depend on the role
before it and the role after it, so the best edits up to each role are carried on.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, functions as F

from motorlot.llm.store import stored

# Turns in a part are those that share all but the last bits of their place.
PART_BITS = 6
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# What a conversation may end in so far, and what each role that may follow leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {
    NOTHING: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
SOUND = {"su", "ua", "au"}
BLANKS = " \t\n\x0b\x0c\r"

FOUND = "blank long, duplicate long, truncated long, illegal long, cost long, starts array<int>, edits array<string>"
TURNS = "array<struct<edit string, role string, text string>>"


def _filled(last: int) -> int:
    """What the conversation ends in after an inserted or re-roled turn, which is never a system turn."""
    return FOLLOWS[last].get("a") or FOLLOWS[last]["u"]


@lru_cache(1 << 16)
def cheapest(marks: str, start: int, end: int) -> tuple[int, str] | None:
    """The cost and letters of the best edits that lead from ``start`` to ``end``, or None if none do.

    ``marks`` has two characters for each turn: the initial of its role and its
    fault (b: blank, d: duplicate, t: truncated, or a dot).
    """
    turns = [marks[k : k + 2] for k in range(0, len(marks), 2)]
    kept_system = start == NOTHING and end == SYSTEM and any(t in ("s.", "st") for t in turns)
    if end in (NOTHING, SYSTEM) and start != end and not kept_system:
        return None
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + {"b": DELETE, "d": DELETE, "t": min(DELETE, TRUNCATED)}.get(turn[1], 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}  # the largest budget that didn't suffice from a turn and role onwards

    def search(k: int, last: int, budget: int) -> str | None:
        if k == len(turns) and last == end:
            return ""
        if least[k] > budget or failed.get((k, last), -1) >= budget:
            return None
        steps = [("I", INSERT, k, _filled(last))]
        if k < len(turns):
            role, fault = turns[k]
            steps.insert(0, ("D", DELETE, k + 1, last))
            if fault in ".t":
                extra = TRUNCATED if fault == "t" else 0
                if role in FOLLOWS[last]:
                    steps.append(("K", extra, k + 1, FOLLOWS[last][role]))
                steps.append(("R", REROLE + extra, k + 1, _filled(last)))
        for letter, cost, onward, role_then in steps:
            if cost <= budget and (rest := search(onward, role_then, budget - cost)) is not None:
                return letter + rest
        failed[k, last] = budget
        return None

    bound = least[0]
    while (path := search(0, start, bound)) is None:
        bound += 1
    return bound, path


def repair(parts: list[str]) -> tuple:
    """Fault counts, cost and edits of one conversation, given the marks of its parts."""
    best = {NOTHING: (0, "", ())}
    for marks in parts:
        reached: dict[int, tuple] = {}
        for start, (cost, letters, path) in best.items():
            for end in FOLLOWS:
                if found := cheapest(marks, start, end):
                    option = cost + found[0], letters + found[1], (path, start, found[1])
                    reached[end] = min(reached.get(end, option), option, key=lambda o: o[:2])
        best = reached
    cost, _, path = min((best[end] for end in (NOTHING, ASSISTANT) if end in best), key=lambda o: o[:2])
    chosen = []
    while path:
        path, *step = path
        chosen.append(step)
    chosen.reverse()
    marks = "".join(parts)
    roles, faults = marks[::2], marks[1::2]
    illegal = sum(a + b not in SOUND for a, b in zip(roles, roles[1:], strict=False))
    return *map(faults.count, "bdt"), illegal, cost, [s for s, _ in chosen], [e for _, e in chosen]


def edited(turns: list, start: int, edits: str) -> list[tuple[str, str, str]]:
    """The repaired turns of one part: edit, role and text."""
    out, rest, last = [], iter(turns), start
    for edit in edits:
        turn = None if edit == "I" else next(rest)
        if edit == "D":
            continue
        last = FOLLOWS[last][turn["role"][0]] if edit == "K" else _filled(last)
        role = turn["role"] if edit == "K" else {USER: "user", ASSISTANT: "assistant"}[last]
        out.append((edit, role, turn["text"] if turn else ""))
    return out


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of the repaired ones.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns stand in the
    order of ``turn``, NULL first, then role and text; a NULL role or text counts as
    one space, and rows without a conv_id are left out.  The first fault of a turn
    counts: it is blank, or repeats role and text of an earlier one, or doesn't end
    in a full stop, exclamation or question mark.  Blank and repeated turns must go.

    The report has ``conv_id``, ``gaps`` (numbers missing between the first and last
    turn), the turns with each fault (``blank``, ``duplicate``, ``truncated``),
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit``, the letters of all edits.  The second table has ``conv_id``,
    ``part``, ``position`` (in this order), ``edit``, ``role`` and ``text``; a
    conversation without a sound turn has no rows there.  Empty tables give empty ones.
    """
    space = F.lit(" ")
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"), F.monotonically_increasing_id().alias("copy")
    )
    order = ["conv_id", "turn", "role", "text", "copy"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "turns").withColumn("said", F.sha2("text", 256))
    repeated = rows.groupBy("conv_id", "role", "said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")

    body = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(body == "", "b").when(F.col("place") > F.col("first"), "d").when(F.right(body, F.lit(1)).isin(*".!?"), ".").otherwise("t")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("?")
    part = F.shiftright("place", PART_BITS).alias("part")
    marked = rows.join(repeated, ["conv_id", "role", "said"], "left").select("conv_id", part, F.struct("place", F.concat(initial, fault).alias("mark")).alias("at"))
    parts = marked.groupBy("conv_id", "part").agg(F.array_join(F.array_sort(F.collect_list("at"))["mark"], "").alias("marks"))
    # Marks are a few bytes but take long to search, so their number of tasks mustn't follow from their size.
    spread = parts.repartition(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), "conv_id")
    whole = spread.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "marks"))).alias("parts"))
    found = whole.select("conv_id", F.col("parts.part").alias("parts"), F.udf(repair, FOUND, useArrow=True)("parts.marks").alias("found"))
    found = stored(found.select("conv_id", "parts", "found.*"), "repairs")

    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")
    report = rows.groupBy("conv_id").agg(missing).join(found, "conv_id")
    report = report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("edits", "").alias("audit"))

    pieces = found.select("conv_id", F.inline(F.arrays_zip(F.col("parts").alias("part"), F.col("starts").alias("start"), F.col("edits").alias("edit"))))
    texts = rows.groupBy("conv_id", part).agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    repaired = texts.join(pieces, ["conv_id", "part"]).select("conv_id", "part", F.posexplode(F.udf(edited, TURNS, useArrow=True)("turns", "start", "edit")))
    return report, repaired.select("conv_id", "part", F.col("pos").alias("position"), "col.*")
