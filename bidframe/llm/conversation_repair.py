"""Repairs the order of speakers in conversations with the cheapest edits.

A repaired conversation is empty or starts with an optional system turn, goes
on with a user and an assistant in turns, and ends with the assistant.  Turns
may be kept (K), given to the other speaker (R), deleted (D) or inserted with
an empty text (I).  Blank turns and repeated ones must go; keeping a truncated
turn has a price.

The edits of a conversation are paths through a lattice of turns and speakers
with whole costs.  The auction algorithm finds them: a path starts at a node
and goes on along an arc whose cost equals the difference of its ends' prices;
where no arc does, the price of the last node rises to the least cost of going
on, and the path gives that node up.  Nodes are taken from the end of the
conversation to its start, so a path ends as soon as it meets a node whose
price is final.  All final prices are costs to the end, so the cheapest edits
are the arcs without slack, and the first of them in ASCII order are followed.

Turns are sorted by conversation over all partitions.  A conversation that
lies in several partitions is repaired in blocks: blocks exchange only the
prices of the four speaker states at their ends.  Nothing but these few
numbers, for at most two conversations a partition, reaches the driver.

Defined results: a null role or text counts as one space; turns with a null
number come first; turns of equal number are ordered by role and text; an
unknown role can't be kept.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidframe.session import cut_lineage

SPACES = " \t\n\v\f\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
CHANGE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}

# Prices of the four states at one place differ by less than this, whatever follows: three edits lead from any to any.
FAR = 50

END = 12  # the kind of a conversation's end; a turn's kind is 4 times its fault (1: truncated, 2: must go) plus its speaker


def _arcs(kind: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits at a turn as (letter, cost, turns used up, next state), in ASCII order."""
    following = ASSISTANT if state == USER else USER
    insert = ("I", INSERT_COST, 0, following)
    if kind == END:
        return [("", 0, 1, state), insert] if state in (NOTHING, ASSISTANT) else [insert]
    fault, role = divmod(kind, 4)
    arcs = [("D", DELETE_COST, 1, state), insert]
    if fault < 2:
        own = {0: SYSTEM, 1: USER, 2: ASSISTANT}.get(role)
        if own == following or own == SYSTEM and state == NOTHING:
            arcs.append(("K", TRUNCATED_COST * fault, 1, own))
        arcs.append(("R", CHANGE_COST + TRUNCATED_COST * fault, 1, following))
    return arcs


ARCS = [[_arcs(kind, state) for state in range(4)] for kind in range(END + 1)]


def prices(kinds: list[int], after: list[int]) -> list[list[int]]:
    """Least costs from each turn and state to the end, where the states cost ``after``."""
    found = [after]
    for kind in reversed(kinds):
        behind = found[-1]
        price = [min(behind)] * 4
        for origin in range(4):
            path = [origin]
            while True:
                state = path[-1]
                least, used, following = min((cost + (behind if used else price)[to], -used, to) for _, cost, used, to in ARCS[kind][state])
                if price[state] < least:
                    price[state] = least
                    if len(path) > 1:
                        path.pop()
                elif used or following < origin:
                    break
                else:
                    path.append(following)
        found.append(price)
    return found[::-1]


def edits(kinds: list[int], price: list[list[int]], state: int) -> Iterator[tuple[int, str, int]]:
    """The cheapest edits from ``state`` on, first in ASCII order, as (turn, letter, state after it)."""
    turn = 0
    while turn < len(kinds):
        letter, used, following = next((letter, used, to) for letter, cost, used, to in ARCS[kinds[turn]][state]
                                       if cost + price[turn + used][to] == price[turn][state])
        yield turn, letter, following
        turn, state = turn + used, following


AT_END = prices([END], [0] * 4)[0]


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns sorted over all partitions, each with its ``fault`` and its ``kind`` (fault and speaker as a number)."""
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    initial = F.left("role", F.lit(1))
    order = ["conv_id", "turn", "role", "text"]
    marked = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).select(
        *order, F.when(last == "", "blank").when(copies > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated").alias("fault"))
    fault = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 4).otherwise(8)
    speaker = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    order.append("kind")  # of equal turns the duplicate comes later
    return cut_lineage(marked.withColumn("kind", fault + speaker).repartitionByRange(*order).sortWithinPartitions(*order)
                       .select("conv_id", F.spark_partition_id().alias("part"), F.col("conv_id").cast("string").alias("name"),
                               "kind", "turn", "role", "text", "fault"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, list[tuple]]]:
    """Part, name and rows of one conversation after another; rows start with part, name and kind."""
    rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns], strict=True))
    for (part, name), own in groupby(rows, key=lambda r: r[:2]):
        yield part, name, list(own)


def _at_edges(ordered: DataFrame, look: Callable[[int, str | None, list[int]], list[int]]) -> list[Row]:
    """The numbers that ``look`` finds in the first and in the last conversation of every part."""

    def outer(batches):
        ends = []
        for part, name, rows in _conversations(batches):
            ends = [*ends[:1], (part, name, [r[2] for r in rows])]
        for part, name, kinds in ends:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([name], pa.string()),
                                              pa.array([look(part, name, kinds)], pa.list_(pa.int64()))], names=["part", "name", "numbers"])

    found = ordered.select("part", "name", "kind").mapInArrow(outer, "part int, name string, numbers array<long>").collect()
    return sorted(found, key=lambda r: r["part"])


def _joints(ordered: DataFrame) -> dict[tuple[int, str | None], tuple[int, list[int] | None]]:
    """For each block of a conversation that lies in several parts: the state before it, and the costs after it (None: nothing follows)."""

    def costs(part, name, kinds):
        return [c for end in range(4) for c in prices(kinds, [0 if state == end else FAR for state in range(4)])[0]]

    blocks = defaultdict(list)
    for part, name, numbers in _at_edges(ordered, costs):
        blocks[name].append((part, numbers))
    after = {}
    for name, parts in blocks.items():
        behind = AT_END
        for part, numbers in reversed(parts if len(parts) > 1 else []):
            after[part, name] = behind
            behind = [min(numbers[4 * end + state] + behind[end] for end in range(4)) for state in range(4)]
    if not after:
        return {}

    def ends(part, name, kinds):
        if (part, name) not in after:
            return []
        price = prices(kinds, after[part, name])
        return [list(edits(kinds, price, state))[-1][2] for state in range(4)]

    joints, states = {}, defaultdict(int)
    for part, name, numbers in _at_edges(ordered, ends):
        if numbers:
            last = part == blocks[name][-1][0]
            joints[part, name] = states[name], None if last else after[part, name]
            states[name] = numbers[states[name]]
    return joints


def repaired_turns(turns: DataFrame) -> DataFrame:
    """All turns with their ``edit``, ``fault`` and new ``role``, and the inserted ones; ``place`` orders them.

    Deleted turns stay in the table, marked D; ``was`` holds the role before
    the repair.  Inserted turns have no number and no role before.
    """
    ordered = _ordered(turns)
    joints = _joints(ordered)
    types = {c: ordered.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}

    def repair(batches):
        names = ["conv_id", "place", "turn", "edit", "role", "was", "text", "fault"]
        out, place = [], 0
        for part, name, rows in _conversations(batches):
            state, after = joints.get((part, name), (NOTHING, None))
            kinds = [r[2] for r in rows] + ([END] if after is None else [])
            for turn, letter, state in edits(kinds, prices(kinds, after or [0] * 4), state):
                _, _, _, conversation, number, role, text, fault = rows[min(turn, len(rows) - 1)]
                place += 1
                if letter == "I":
                    out.append((conversation, (part << 33) + place, None, "I", SPEAKERS[state], None, "", None))
                elif letter:
                    out.append((conversation, (part << 33) + place, number, letter, SPEAKERS[state] if letter == "R" else role, role, text, fault))
            if len(out) > 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), arrow, strict=True)], names=names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), arrow, strict=True)], names=names)

    schema = StructType.fromDDL(f"conv_id {types['conv_id']}, place long, turn {types['turn']}, edit string, role string, was string, "
                                "text string, fault string")
    arrow = list(to_arrow_schema(schema).types)
    return ordered.select("part", "name", "kind", "conv_id", "turn", "role", "text", "fault").mapInArrow(repair, schema)


def conversation_report(repaired: DataFrame) -> DataFrame:
    """Per conversation its missing turn numbers, faults, speakers out of order, the cost and letters of its edits, and a hash of its repaired text.

    Reads each conversation in order and keeps counts only, however long it is.
    """
    conversation = repaired.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = to_arrow_schema(StructType([repaired.schema["conv_id"]])).types[0]

    def summary(rows):
        n = dict.fromkeys(counts, 0)
        first = number = before = None
        letters, text, started = [], hashlib.sha256(), False
        for _, turn, edit, role, was, words, fault in rows:
            letters.append(edit)
            n["cost"] += {"K": 0, "R": CHANGE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
            if fault:
                n[fault] += 1
            if edit != "I":
                n["illegal"] += before is not None and before + was[:1] not in ("su", "ua", "au")
                before = was[:1]
            if turn is not None:
                n["gaps"] += 0 if number is None or turn == number else turn - number - 1
                number = turn
            if edit != "D":
                text.update(f"{chr(10) if started else ''}{role}:{words}".encode())
                started = True
        return *n.values(), "".join(letters), text.hexdigest()

    def report(batches):
        rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns], strict=True))
        found = groupby(rows, key=lambda r: r[0])
        while part := [(c, *summary(own)) for c, own in islice(found, 1000)]:
            columns = list(zip(*part, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *[pa.array(c, pa.int64()) for c in columns[1:7]],
                                              *[pa.array(c, pa.string()) for c in columns[7:]]], names=["conv_id", *counts, "audit", "repaired_sha256"])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "turn", "edit", "role", "was", "text", "fault")
            .mapInArrow(report, f"conv_id {conversation}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"))
