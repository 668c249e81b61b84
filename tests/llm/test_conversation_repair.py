import hashlib
import random
import re
from collections import defaultdict
from heapq import heappop, heappush

from bidframe.llm import conversation_repair as repair


def fault_of(rows, i):
    role, text = rows[i][1:]
    if not re.search(r"[^\x20\x09-\x0D]", text):
        return "blank"
    if (role, text) in [r[1:] for r in rows[:i]]:
        return "duplicate"
    return None if re.findall(r"[^\x20\x09-\x0D]", text)[-1] in ".!?" else "truncated"


def cheapest(rows):
    """The least (cost, edits, turns), by a search over whole edit strings."""
    faults = [fault_of(rows, i) for i in range(len(rows))]
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, turns = heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, turns
        state = i, roles[-1:]
        if state in done:
            continue
        done.add(state)
        moves = [("I", 3, 0, r, "") for r in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            moves.append(("D", 4, 1, None, None))
            if faults[i] not in ("blank", "duplicate"):
                late = 3 * (faults[i] == "truncated")
                moves += [("K", late, 1, role, text)] + [("R", 3 + late, 1, r, text) for r in ("user", "assistant")]
        for letter, price, used, role, text in moves:
            new = roles + role[:1] if role is not None else roles
            if role == "" or not re.fullmatch("s?(ua)*u?", new):
                continue
            heappush(queue, (cost + price, audit + letter, i + used, new, turns if role is None else (*turns, f"{role}:{text}")))


def expected(rows):
    rows = sorted(((t, *[" " if c is None else c for c in words]) for t, *words in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults = [fault_of(rows, i) for i in range(len(rows))]
    numbers = {r[0] for r in rows} - {None}
    cost, audit, turns = cheapest(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(8)  # conversations made up for the test
    talks = defaultdict(list)
    for c in range(300):
        for _ in range(rng.randrange(1, 8)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", None, "", "tool"])
            talks[c].append((rng.choice([None, *range(9)]), role, rng.choice(["Hi.", "So", "Yes! \n", " \t", "", None, "Why?", "A.", "B?", "C!"])))
    table = spark.createDataFrame([(c, *r) for c, rows in talks.items() for r in rows], "conv_id long, turn long, role string, text string")
    found = {r[0]: tuple(r[1:]) for r in repair.conversation_report(repair.repaired_turns(table)).collect()}
    assert found == {c: expected(rows) for c, rows in talks.items()}


def test_a_conversation_over_many_partitions_is_repaired_alike(spark):
    rng = random.Random(9)
    rows = [(7, t, rng.choice(["user", "assistant", "system"]), rng.choice([f"Turn {t}.", f"Turn {t}", ""])) for t in range(4000)]
    table = spark.createDataFrame(rows + [(8, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = repair.repaired_turns(table)
    assert turns.where("conv_id = 7").selectExpr("shiftright(place, 33)").distinct().count() > 2
    found = repair.conversation_report(turns).where("conv_id = 7").first()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert tuple(found[1:]) == expected([r[1:] for r in rows])


def test_empty_table_and_other_columns(spark):
    table = spark.createDataFrame([(None, 1, "user", "Hi.", 5)], "conv_id string, turn int, role string, text string, place int")
    assert [tuple(r)[:7] for r in repair.conversation_report(repair.repaired_turns(table)).collect()] == [(None, 0, 0, 0, 0, 0, 3)]
    assert repair.conversation_report(repair.repaired_turns(table.limit(0))).count() == 0
