"""Repeated lines, misspelled words and broken conversations against plain versions. All texts and turns here are made up."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from surveyspark.llm import queries
from surveyspark.llm.conversations import repair, repair_conversations
from surveyspark.llm.line_duplicates import drop_repeated_lines
from surveyspark.llm.spelling import END, near_pairs, spelling_variants, word_counts
from tests.llm import brute

SPACE = " \t\n\v\f\r"


def _key(line):
    return line.strip(SPACE).translate(brute.LOWER)


def _check_lines(docs, **options):
    rows = [(r[0], (r[1] or "").split("\n")) for r in docs.select("doc_id", "text").collect()]
    holders = defaultdict(list)
    for doc, lines in rows:
        for key in {_key(line) for line in lines}:
            holders[key].append((doc is not None, doc, [_key(line) for line in lines].index(key)))
    least = options["least_docs"]
    repeated = {k: min(h)[1:] for k, h in holders.items() if len(h) >= least and len(k) >= options.get("least_chars", 1)}
    expected = []
    for doc, lines in rows:
        stays = lambda i, line: options.get("keep_first") and repeated[_key(line)] == (doc, i)
        kept = [line for i, line in enumerate(lines) if _key(line) not in repeated or stays(i, line)]
        expected.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = [tuple(r) for r in drop_repeated_lines(docs, **options).collect()]
    assert Counter(found) == Counter(expected)
    return sum(r[3] for r in found)


def test_repeated_lines(documents, odd_texts, no_texts):
    assert _check_lines(documents, least_docs=10) > 0
    assert _check_lines(documents, least_docs=3, least_chars=30, keep_first=True) > 0
    _check_lines(odd_texts, least_docs=2)
    assert drop_repeated_lines(no_texts).count() == 0


def test_a_full_filter_changes_no_result(spark, documents):
    made = [(None, "a\n A \nb"), (1, "a\nc"), (1, "a\nc"), (2, "x\nC\nc"), (3, None), (4, "é\nÉ\n\n"), (5, "É")]
    docs = documents.select("doc_id", "text").limit(200).unionAll(spark.createDataFrame(made, "doc_id bigint, text string"))
    assert _check_lines(docs, least_docs=2, filter_bytes=1) > 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _check_words(counts, frame, **options):
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and v != w and _near(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}
    found = {r["word"]: r for r in spelling_variants(frame, **options).collect()}
    assert found.keys() == counts.keys()
    for word, row in found.items():
        root = word
        while form[root]:
            root = form[root]
        assert tuple(row) == (word, form[word], root, counts[word], len(near[word]), counts.get(form[word])), word


def test_words_of_documents(documents, odd_texts, no_texts):
    for docs in (documents.where("doc_id % 9 = 0"), odd_texts):
        counts = Counter()
        for (text,) in docs.select("text").collect():
            counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(brute.LOWER)) if len(w) >= 7)
        counts = {w: n for w, n in counts.items() if n >= 2}
        words = word_counts(docs)
        assert {r["word"]: r["n"] for r in words.collect()} == counts
        _check_words(counts, words)
    assert spelling_variants(word_counts(no_texts)).count() == 0


@pytest.mark.parametrize("task_words", [20_000, 7])
def test_near_words_of_few_letters(spark, task_words):
    """With few words per task, most first letters are shared by more words than fit."""
    draw = random.Random(4)
    made = {"".join(draw.choices("abé", k=draw.randrange(1, 8))): 10 ** draw.randrange(5) for _ in range(250)}
    made["a" * 3000], made["a" * 3001] = 1, 10
    _check_words(made, spark.createDataFrame(list(made.items()), "word string, n bigint"), task_words=task_words)


def test_near_pairs_are_found_once():
    draw = random.Random(8)
    for _ in range(100):
        words = sorted({"".join(draw.choices("abc", k=draw.randrange(6))) + END for _ in range(40)})
        expected = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if _near(words[i], words[j])]
        assert sorted(tuple(sorted(p)) for p in near_pairs(words)) == expected


def _cheapest(shape):
    """Cost and first audit among the cheapest of all edit sequences, tried in order of their cost."""
    heap, least, audits = [(0, "", 0, "")], None, []
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if least is not None and cost > least:
            break
        if at == len(shape) and re.fullmatch("(s?(ua)+)?", roles):
            least = cost
            audits.append(audit)
        if len(roles) > len(shape) + 3 or not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role))
        if at < len(shape):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            letter, cut = shape[at], 3 * shape[at].isupper()
            if letter != "-":
                heapq.heappush(heap, (cost + cut, audit + "K", at + 1, roles + letter.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + cut + 3, audit + "R", at + 1, roles + role))
    return least, min(audits)


def test_cheapest_repairs():
    draw = random.Random(2)
    for _ in range(600):
        shape = "".join(draw.choice("sSuUaAuaua-x") for _ in range(draw.randrange(7)))
        assert repair(shape)[:2] == _cheapest(shape), shape


def _expected_repair(turns):
    """turns: (turn, role, text) of one conversation."""
    filled = lambda value: " " if value is None else value
    rows = sorted((t is not None, t or 0, filled(r), filled(x)) for t, r, x in turns)
    seen, shape, faults = set(), "", Counter()
    for _, _, role, text in rows:
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not text.strip(SPACE):
            fault, letter = "blank", "-"
        elif (role, text) in seen:
            fault, letter = "duplicate", "-"
        elif text.strip(SPACE)[-1] not in ".!?":
            fault, letter = "truncated", letter.upper()
        else:
            fault = None
        seen.add((role, text))
        faults[fault] += 1
        shape += letter
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = _cheapest(shape)
    length, place, lines = len(audit) - audit.count("D"), 0, []
    for edit in audit:
        _, _, role, text = rows[place] if edit != "I" else (0, 0, "", "")
        place += edit != "I"
        if edit != "D":
            lines.append((role if edit == "K" else "assistant" if (length - len(lines)) % 2 else "user") + ":" + text)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


def test_conversation_repairs(spark, sf001):
    draw = random.Random(6)
    given = spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text")
    texts = ["Yes.", "No!\n", "and then", " ", "", None, "é?", "Good. \t"]
    made = [
        (10_000 + c, draw.choice([None, t, t, t]), draw.choice(["user", "assistant", "system", "tool", "", None, "user"]), draw.choice(texts))
        for c in range(150)
        for t in range(draw.randrange(1, 6))
    ]
    turns = given.unionAll(spark.createDataFrame(made, given.schema))
    groups = defaultdict(list)
    for conv, *turn in turns.collect():
        groups[conv].append(turn)
    asked = turns.select("conv_id").unionAll(spark.createDataFrame([(-1,)], "conv_id bigint"))
    found = {r["conv_id"]: tuple(r)[1:] for r in queries.conversation_repairs(turns, asked).collect()}
    assert found.pop(-1) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {conv: _expected_repair(of) for conv, of in groups.items()}


def test_conversations_without_rows_or_ids(spark):
    turns = spark.createDataFrame([(None, 0, "user", "Hi.", 1), (None, 1, "assistant", "Hi.", 1)], "conv_id bigint, turn bigint, role string, text string, place int")
    plans, repaired = repair_conversations(turns)
    assert plans.first()["audit"] == "KK" and [r["role"] for r in repaired.orderBy("position").collect()] == ["user", "assistant"]
    plans, repaired = repair_conversations(turns.limit(0))
    assert plans.count() == repaired.count() == 0
