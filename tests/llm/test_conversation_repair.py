"""Repaired conversations against a search through all edits."""

import hashlib
import heapq
import random
import re

from salesmart.llm import conversation_repair
from salesmart.llm.conversation_repair import cheapest_edits, repair_report, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"
SOUND = re.compile("(s?(ua)+)?")


def all_edits(turns):
    """The cheapest edits found by trying them all, cheapest first: (cost, letters, turns afterwards)."""
    waiting, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, done, out = heapq.heappop(waiting)
        initials = "".join(role[:1] or "-" for role, _ in out)
        if done == len(turns) and SOUND.fullmatch(initials):
            return cost, audit, out
        if (cost, audit) in seen or not re.fullmatch("s?(ua)*u?", initials):
            continue
        seen.add((cost, audit))
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 2, audit + "I", done, (*out, (role, ""))))
        if done == len(turns):
            continue
        role, text, fault = turns[done]
        heapq.heappush(waiting, (cost + 3, audit + "D", done + 1, out))
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            heapq.heappush(waiting, (cost + extra, audit + "K", done + 1, (*out, (role, text))))
            for new in ("user", "assistant"):
                heapq.heappush(waiting, (cost + 2 + extra, audit + "R", done + 1, (*out, (new, text))))


def expected(rows, more_ids=()):
    for conv_id in sorted({row[0] for row in rows} | set(more_ids)):
        mine = [(turn, role if role is not None else " ", text if text is not None else " ") for key, turn, role, text in rows if key == conv_id]
        mine.sort(key=lambda row: (row[0] is not None, row))
        counts, turns, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], set()
        for _, role, text in mine:
            body = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
            counts[fault] = counts.get(fault, 0) + 1
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = [turn for turn, _, _ in mine if turn is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, out = all_edits(turns)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        yield conv_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest


def made_up(conversations=150):
    """Made-up turns with every kind of damage."""
    chance = random.Random(8)
    texts = ["Yes.", "No!", "Cut off", "", None, " \n\t", "Why? ", "É. ", "Or?"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    return [
        (conv_id, chance.choice([turn, turn, turn, turn * 2, None]), chance.choice(roles), chance.choice(texts))
        for conv_id in range(conversations)
        for turn in range(chance.randrange(1, 7))
    ]


def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)


def test_repair_equals_a_search_through_all_edits(spark):
    rows = made_up()
    report = repair_report(table(spark, rows), table(spark, [*rows, (-5, 0, "", "")]))
    assert sorted(tuple(row) for row in report.collect()) == list(expected(rows, [-5]))


def test_repaired_turns_are_sound(spark):
    rows = made_up(40)
    turns = repaired_conversations(table(spark, rows)).orderBy("conv_id", "turn").collect()
    for conv_id in {row[0] for row in rows}:
        mine = [row for row in turns if row.conv_id == conv_id]
        assert SOUND.fullmatch("".join(row.role[0] for row in mine))
        assert [row.turn for row in mine] == list(range(len(mine)))


def test_no_conversations(spark):
    assert repair_report(table(spark, [])).count() == 0
    assert repaired_conversations(table(spark, [])).count() == 0


def test_stretches_change_nothing(monkeypatch):
    chance = random.Random(3)
    conversations = [bytes(chance.choice([1, 2, 3, 2, 3, 0, 6, 10, 11]) for _ in range(chance.randrange(40))) for _ in range(300)]
    whole = [cheapest_edits(turns) for turns in conversations]
    monkeypatch.setattr(conversation_repair, "STRETCH", 3)
    assert [cheapest_edits(turns) for turns in conversations] == whole


def test_a_very_long_conversation():
    assert cheapest_edits(bytes([1] + [2, 3] * 50_000)) == "K" * 100_001
