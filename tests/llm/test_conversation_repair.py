"""Repaired conversations against a search through all edits."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from logmetrics.llm import conversation_repair

TURNS = "conv_id long, turn long, role string, text string, step string"


def fault_of(said, role, text):
    if not text.strip(conversation_repair.SPACE):
        return "blank"
    if (role, text) in said:
        return "duplicate"
    return None if text.strip(conversation_repair.SPACE)[-1] in ".!?" else "truncated"


def cheapest(rows):
    """Cost, letters and turns of the cheapest edits, by trying all of ever higher cost."""

    def tries(at, left, letters, out):
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out)):
            yield letters, out
        if left >= 3:
            for role in ("user", "assistant"):
                yield from tries(at, left - 3, letters + "I", [*out, (role, "")])
        if at == len(rows):
            return
        role, text, fault = rows[at]
        if left >= 4:
            yield from tries(at + 1, left - 4, letters + "D", out)
        if fault in (None, "truncated"):
            left -= 3 * (fault == "truncated")
            if left >= 0:
                yield from tries(at + 1, left, letters + "K", [*out, (role, text)])
            if left >= 3:
                for new in ("user", "assistant"):
                    yield from tries(at + 1, left - 3, letters + "R", [*out, (new, text)])

    for cost in range(4 * len(rows) + 1):
        found = sorted(tries(0, cost, "", []))
        if found:
            return cost, *found[0]


def test_repairs_agree_with_a_search_through_all_edits(spark):
    """Made-up chat turns with every kind of fault, nulls, and turns with one number."""
    rng = random.Random(6)
    rows = []
    for conv in range(300):
        for _ in range(rng.randrange(1, 6)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            rows.append((conv, rng.choice([None, *range(8)]), role, rng.choice(["Yes.", "No! ", "Maybe", "x.\n", "\t ", "", None]), "z"))
    got = {r.conv_id: r for r in conversation_repair.repair_summary(spark.createDataFrame(rows, TURNS).repartition(5)).collect()}
    assert len(got) == 300
    for conv in range(300):
        told = sorted(((t if t is not None else -1), role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        said, marked = set(), []
        for _, role, text in told:
            marked.append((role, text, fault_of(said, role, text)))
            said.add((role, text))
        cost, letters, out = cheapest(marked)
        numbers = {t for t, _, _ in told if t >= 0}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(told, told[1:], strict=False)]
        g = got[conv]
        assert (g.cost, g.audit) == (cost, letters), marked
        assert g.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert g.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert g.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert [g.blank, g.duplicate, g.truncated] == [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]


@pytest.mark.parametrize("roles", ["ua", "a", "uuaa", "random"])
def test_edits_of_a_long_conversation_are_settled_on_the_way(roles):
    """A made-up conversation of 5000 turns against the same search with whole edit lists."""
    rng = random.Random(1)
    names = {"s": "system", "u": "user", "a": "assistant"}
    told = [names[rng.choice("suua") if roles == "random" else roles[i % len(roles)]] for i in range(5000)]
    faults = [rng.choice([None, None, None, "blank", "truncated"]) for _ in told]
    repair, letters, waiting = conversation_repair.Repair(), "", 0
    for i, (role, fault) in enumerate(zip(told, faults, strict=True)):
        letters += "".join(e.letter for e in repair.add((i,), role, fault))
        waiting = max(waiting, i + 1 - len(letters.replace("I", "")))
    letters += "".join(e.letter for e in repair.end())
    assert waiting < 100

    best = {"": (0, "")}  # by the last role's initial

    def relax(best):
        for a, b in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a"), ("a", "u")):
            if a in best:
                new = (best[a][0] + 3, best[a][1] + "I")
                best[b] = min(best.get(b, new), new)
        return best

    best = relax(best)
    for role, fault in zip(told, faults, strict=True):
        new, extra = {}, 3 * (fault == "truncated")
        for last, (cost, done) in best.items():
            options = [(last, 4, "D")]
            if fault != "blank":
                options += [(to, extra + (0 if to == role[0] else 3), "K" if to == role[0] else "R") for to in "sua" if last + to in ("s", "u", "su", "au", "ua") and (to != "s" or role[0] == "s")]
            for to, more, letter in options:
                new[to] = min(new.get(to, (10**9, "")), (cost + more, done + letter))
        best = relax(new)
    assert letters == min(best[""], best["a"])[1]


def test_ids_of_any_type_and_empty_tables(spark):
    turns = spark.createDataFrame([("a", 1, "user", "Hi."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Yes.")], "conv_id string, turn int, role string, text string")
    assert {(r.conv_id, r.audit) for r in conversation_repair.repair_summary(turns).collect()} == {("a", "KI"), (None, "KK")}
    assert conversation_repair.repair_summary(turns.where(F.lit(False))).count() == 0
