import random
import re
from hashlib import sha256
from heapq import heappop, heappush

from lifelog.llm import dialogues
from tests.frames import spark_rows

WHITE = "[\x20\x09-\x0D]"
COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def faults(turns):
    seen = set()
    for _, role, text in turns:
        visible = re.sub(WHITE, "", text)
        yield "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        seen.add((role, text))


def search(turns, found):
    """Cheapest edits by trying all in order of cost, then by letters."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        if (at, roles) in done or len(roles) > 2 * len(turns) + 2 or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles))
        for role in ("user", "assistant"):
            heappush(queue, (cost + 3, audit + "I", at, roles + role[0], (*out, (role, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heappush(queue, (cost + 4, audit + "D", at + 1, roles, out))
            if found[at] not in ("blank", "duplicate"):
                more = 3 * (found[at] == "truncated")
                heappush(queue, (cost + more, audit + "K", at + 1, roles + role[:1], (*out, (role, text))))
                for other in ("user", "assistant"):
                    heappush(queue, (cost + more + 3, audit + "R", at + 1, roles + other[0], (*out, (other, text))))


def expected(conv_id, rows):
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode()))
    found = list(faults(turns))
    cost, audit, out = search(turns, found)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    return (conv_id, gaps, *(found.count(f) for f in dialogues.FAULTS), illegal, cost, audit, digest), out


def test_repairs_equal_a_search_over_all_edits(spark):
    """Made-up chat turns with every fault, ties, repeats and null values."""
    rng = random.Random(5)
    texts = ["Hi.", "Why?", "é", "so", "", " \n", None, "Yes!\t", "a "]
    conversations = {c: [(rng.choice([None, *range(9)]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]), rng.choice(texts))
                         for _ in range(rng.randint(1, 7))] for c in range(300)}
    conversations |= {None: [(0, "user", "Hi."), (0, "user", "Hi.")], 2**60 + 1: [(1, "system", "S.")], -1: [(None, "user", None)]}
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, summary string")
    summaries = dialogues.repair_summaries(turns)
    want = {c: expected(c, turns) for c, turns in conversations.items()}
    found = {r.conv_id: tuple(r) for r in dialogues.repair_digests(turns, summaries).select(COLUMNS).collect()}
    assert found == {c: row for c, (row, _) in want.items()}
    repaired = dialogues.repaired_turns(turns, summaries).collect()
    assert {tuple(r) for r in repaired} == {(c, i, *turn) for c, (_, out) in want.items() for i, turn in enumerate(out)}


def test_a_long_conversation_and_an_empty_table(spark):
    turns = spark.range(6001).selectExpr("1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, repeat(' word', 200), '.') AS text")
    row = dialogues.repair_digests(turns, dialogues.repair_summaries(turns)).first()
    assert (row.cost, row.audit) == (3, "K" * 6001 + "I")
    none = turns.limit(0)
    assert spark_rows(dialogues.repair_digests(none, dialogues.repair_summaries(none)))[1] == []
