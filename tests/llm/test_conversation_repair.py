"""Conversation repair against every possible audit of small made-up conversations."""

import hashlib
import itertools
import random

import pytest

from crashlens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, copies long, place string"


def _faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        bare = text.rstrip(repair.BLANKS)
        kind = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        found.append(kind)
        seen.add((role, text))
    return found


def _apply(rows, faults, audit):
    """Cost and repaired rows of an audit, or None if it breaks a rule; tries both roles for R and I."""
    best = None
    for roles in itertools.product(("user", "assistant"), repeat=audit.count("R") + audit.count("I")):
        given, source, cost, out = iter(roles), iter(zip(rows, faults, strict=True)), 0, []
        for letter in audit:
            if letter == "I":
                cost, out = cost + 5, [*out, (next(given), "")]
                continue
            (_, role, text), fault = next(source)
            if letter == "D":
                cost += 2
            elif fault in ("blank", "duplicate"):
                break
            else:
                cost += 5 * (fault == "truncated") + (letter == "R")
                out.append((next(given) if letter == "R" else role, text))
        else:
            initials = "".join(r[:1] or "-" for r, _ in out)
            turns = initials.removeprefix("s")
            if not initials or turns and turns == "ua" * (len(turns) // 2):
                best = min(best or (cost, out), (cost, out))
    return best


def _brute_force(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = _faults(rows)
    options = []
    for letters in itertools.product(("K", "R", "D", "IK", "IR", "ID"), repeat=len(rows)):
        audit = "".join(letters)
        for end in ("", "I"):
            if done := _apply(rows, faults, audit + end):
                options.append((done[0], audit + end, done[1]))
    cost, audit, out = min(options, key=lambda x: x[:2])
    turns = {r[0] for r in rows if r[0] is not None}
    initials = [r[1][:1] for r in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations: all kinds of roles, missing turns, repeats and blank texts."""
    rng = random.Random(5)
    texts = ["Yes.", "No!", "maybe", " \t", "", "é?", "Yes. \n"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " ", ""]
    made = {}
    for conv_id in range(60):
        turns = [rng.choice([None, *range(8)]) for _ in range(rng.randrange(1, 5))]
        made[conv_id] = [(turn, rng.choice(roles), rng.choice(texts)) for turn in turns]
    made[None] = [(1, "user", "Hello."), (2, "assistant", "Hi.")]
    return made


@pytest.mark.parametrize("stretch", [1, 2, 10_000])
def test_repairs_equal_brute_force(spark, talks, monkeypatch, stretch):
    # Short stretches send conversations through the same path as those that span partitions.
    original = repair._solve

    def short(rows):
        repair.STRETCH_ROWS = stretch
        return original(rows)

    monkeypatch.setattr(repair, "_solve", short)
    rows = [(conv_id, *row, 1, "x") for conv_id, talk in talks.items() for row in talk]
    found = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    got = {r.conv_id: tuple(r[1:]) for r in found}
    assert len(found) == len(talks) and got == {conv_id: _brute_force(talk) for conv_id, talk in talks.items()}


def test_absent_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a.", 0, ""), (2, 0, "user", "a.", 2, ""), (2, 1, "assistant", "b.", 1, "")], SCHEMA)
    found = {r.conv_id: tuple(r[1:]) for r in repair.repair_conversations(rows).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert found[1] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert found[2] == (0, 0, 1, 0, 1, 2, "KDK", hashlib.sha256(b"user:a.\nassistant:b.").hexdigest())
    assert repair.repair_conversations(rows.limit(0)).count() == 0


def test_audits_compare_like_their_texts(monkeypatch):
    rng = random.Random(3)
    root = repair.Audit(None, "")
    for prime in (repair.HASH_PRIME, 3):  # with the second one, hashes often agree by chance
        monkeypatch.setattr(repair, "HASH_PRIME", prime)
        level = [root]
        for _ in range(60):
            # One node per text, as the repair makes them.
            made = {}
            for node in level:
                for letter in rng.sample("KRD", 2):
                    made[node.text() + letter] = repair.Audit(node, letter)
            level = rng.sample(list(made.values()), min(6, len(made)))
            for one, other in itertools.permutations(level, 2):
                assert repair.comes_first(one, other) == (one.text() < other.text())


def test_long_conversations_are_solved_in_stretches(spark):
    # Two thousand copies of one row, and a conversation of ten thousand different ones.
    rows = [(1, 5, "user", "Again.", 1, "")] * 2000
    rows += [(2, t, ("user", "assistant")[t % 2], f"Turn {t}.", 1, "") for t in range(10_000)]
    found = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].audit, found[1].duplicate, found[1].cost) == ("D" * 2000, 1999, 4000)
    assert (found[2].audit, found[2].cost, found[2].gaps) == ("K" * 10_000, 0, 0)
