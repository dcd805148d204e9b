"""Spelling variants: words of a corpus that are one edit apart, found by finite-state composition.

The words, as a minimal acceptor, are composed with a transducer that makes one edit and with the
acceptor again. Two words that are one edit apart agree either in their first letters or, read
backwards, in their last ones. So the composition runs apart for each initial state, reached
by those letters, in either direction.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.batches import small_batches
from surveyspark.session import save_table

LETTERS = r"[A-Za-zÀ-ÿ]"
TASK_WORDS = 20_000
END = "\0"
_PENDING = 200_000  # different words that a task counts before it passes them on


def word_counts(docs: DataFrame, least_chars: int = 7, least_count: int = 2, text_col: str = "text") -> DataFrame:
    """(word, n): the words of all texts, A-Z lower-cased, with how often each occurs.

    Words are the longest runs of Latin letters up to U+00FF. Shorter words than `least_chars` and
    rarer ones than `least_count` are left out. Null texts have no word.
    """

    def count(batches):
        run, found = re.compile(LETTERS + "{%d,}" % least_chars), Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > _PENDING:
                    yield _pairs(found)
                    found = Counter()
        yield _pairs(found)

    words = small_batches(docs).select(text_col).mapInArrow(count, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _pairs(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"]
    )


def spelling_variants(words: DataFrame, least_ratio: int = 10, task_words: int = TASK_WORDS) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    `words` has distinct words and their counts n, as `word_counts` returns them. Words are near
    when one inserted, deleted or replaced character turns one into the other; n_near counts
    them. form is the near word with the largest n (of equals, the first in code-point
    order), if that is at least `least_ratio` times the word's own; form_n is its n. root is where
    following the forms ends, or the word itself. Rows with a null word or count are left out; an
    empty table gives an empty result. `least_ratio` must be above 1.
    """
    words = save_table(words.select("word", F.col("n").cast("bigint").alias("n")).dropna(), "words")
    near = _near_words(words, task_words).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("rank"), "best")).alias("top")
    )
    known = words.join(near, "word", "left")
    top_n = -F.col("top.rank")
    usual = top_n >= least_ratio * F.col("n")
    formed = save_table(
        known.select(
            "word",
            F.when(usual, F.col("top.best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(usual, top_n).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends. Each pass doubles the steps taken; counts rise on the way, so it ends."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = forms.join(onward, "root", "left")
        forms = save_table(moved.select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "word-roots")
        if forms.where("beyond is not null").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", "root")


def _near_words(words: DataFrame, task_words: int) -> DataFrame:
    """(word, n_near, best_n, best) per word and task; each pair of near words is found once."""
    least = words.agg(F.min(F.length("word"))).first()[0] or 0
    front = least // 2

    def side(forward: bool, path: Column, depth: int) -> Column:
        return F.struct(F.lit(forward).alias("forward"), F.concat(path, F.lit(END)).alias("path"), F.lit(depth).alias("depth"))

    sides = F.array(side(True, F.col("word"), front), side(False, F.reverse("word"), least - front))
    paths = words.select("word", "n", F.explode(sides).alias("side")).select("word", "n", "side.*")
    tasks = -(-2 * words.count() // task_words) or 1
    part = F.pmod(F.xxhash64("forward", "start", "rest"), F.lit(tasks)).alias("part")

    def compose(table: pa.Table) -> pa.Table:
        groups: dict[tuple, list[tuple]] = defaultdict(list)
        for *state, tail, word, n in zip(*(c.to_pylist() for c in table.drop_columns("part").columns)):
            groups[tuple(state)].append((tail, word, n))
        found: dict[str, list] = {}
        for (is_forward, _, rest), members in groups.items():
            members.sort()
            tails = [m[0] for m in members]
            for i, j in near_pairs(tails) if rest is None else _edited_first(tails, rest):
                (_, a, n_a), (_, b, n_b) = members[i], members[j]
                if is_forward or a[:front] != b[:front]:
                    for word, near in ((a, (-n_b, b)), (b, (-n_a, a))):
                        seen = found.setdefault(word, [0, near])
                        seen[0], seen[1] = seen[0] + 1, min(seen[1], near)
        return pa.table(
            {
                "word": pa.array(list(found), pa.string()),
                "n_near": pa.array([n for n, _ in found.values()], pa.int64()),
                "best_n": pa.array([-best[0] for _, best in found.values()], pa.int64()),
                "best": pa.array([best[1] for _, best in found.values()], pa.string()),
            }
        )

    placed = _by_initial_state(paths, task_words).select(part, "forward", "start", "rest", "tail", "word", "n")
    return placed.groupBy("part").applyInArrow(compose, "word string, n_near bigint, best_n bigint, best string")


def _by_initial_state(paths: DataFrame, task_words: int) -> DataFrame:
    """Each path cut into `start`, which leads to its initial state, and `tail`, for the composition from there.

    A state with more than `task_words` paths gives way to the next ones. What would be lost
    between them, edits of the very next letter, becomes groups of paths that are equal but for
    that letter: `rest` is what follows it, and `tail` the letter, or nothing where it is missing.
    """
    placed = None
    while True:
        paths = paths.withColumn("start", F.substring("path", F.lit(1), F.col("depth")))
        crowded = paths.groupBy("forward", "start").count().where(F.col("count") > task_words)
        crowded = save_table(crowded.select("forward", "start"), "crowded-states")
        after = lambda skipped: F.substring("path", F.col("depth") + 1 + skipped, F.length("path"))
        columns = ["forward", "start", "rest", "tail", "word", "n"]
        calm = paths.join(crowded, ["forward", "start"], "left_anti")
        calm = calm.withColumns({"rest": F.lit(None).cast("string"), "tail": after(0)}).select(columns)
        placed = calm if placed is None else placed.unionAll(calm)
        if crowded.isEmpty():
            return placed
        paths = save_table(paths.join(crowded, ["forward", "start"], "left_semi"), "crowded-paths")
        letter = F.substring("path", F.col("depth") + 1, F.lit(1))
        with_letter = paths.where(letter != END).withColumns({"rest": after(1), "tail": letter})
        without = paths.withColumns({"rest": after(0), "tail": F.lit("")})
        placed = placed.unionAll(with_letter.select(columns)).unionAll(without.select(columns))
        paths = paths.withColumn("depth", F.col("depth") + 1)


def _edited_first(letters: list[str], rest: str) -> Iterator[tuple[int, int]]:
    """Pairs among words that are equal but for one letter, which differs or is missing at the first difference."""
    return ((i, j) for i, j in combinations(range(len(letters)), 2) if letters[i] or letters[j] != rest[0])


def near_pairs(paths: list[str]) -> Iterator[tuple[int, int]]:
    """Places (i, j) of all paths that are one edit apart, each pair once.

    `paths` are sorted, distinct, and end in `END`. Their minimal acceptor is composed with one edit,
    made where the two words first differ, and with itself. A state also counts the words below
    it, so that the way through the acceptor gives a word's place.
    """
    arcs, sizes, root = _acceptor(paths)
    equal = [(root, 0)]
    while equal:
        state, at = equal.pop()
        if sizes[state] < 2:
            continue
        steps = arcs[state]
        equal += [(to, at + before) for to, before in steps.values()]
        for letter, (to, before) in steps.items():
            if letter == END:
                continue
            for other, (goal, ahead) in steps.items():
                if other == letter:
                    continue
                if END != other < letter:  # replaced
                    yield from _common(arcs, sizes, goal, at + ahead, to, at + before)
                if other in arcs[to]:  # inserted
                    beyond, more = arcs[to][other]
                    yield from _common(arcs, sizes, goal, at + ahead, beyond, at + before + more)


def _common(arcs: list[dict], sizes: list[int], p: int, i: int, q: int, j: int) -> Iterator[tuple[int, int]]:
    """Places of the words that go on alike from the states p and q."""
    pairs = [(p, i, q, j)]
    while pairs:
        p, i, q, j = pairs.pop()
        if p == q:
            yield from ((i + k, j + k) for k in range(sizes[p]))
            continue
        for letter, (to, before) in arcs[p].items():
            if letter in arcs[q]:
                goal, ahead = arcs[q][letter]
                pairs.append((to, i + before, goal, j + ahead))


def _acceptor(paths: list[str]) -> tuple[list[dict[str, tuple[int, int]]], list[int], int]:
    """The minimal acceptor of sorted paths: arcs as letter -> (state, words before it), words per state, first state."""
    arcs: list[dict[str, tuple[int, int]]] = [{}]
    sizes, known = [1], {(): 0}
    open_states: list[list[tuple[str, int]]] = [[]]
    last = ""

    def number(steps: tuple[tuple[str, int], ...]) -> int:
        if steps not in known:
            known[steps], size = len(arcs), 0
            arcs.append({})
            for letter, to in steps:
                arcs[-1][letter] = (to, size)
                size += sizes[to]
            sizes.append(size)
        return known[steps]

    def settle(depth: int) -> None:
        """Number the states that no later path can change: those beyond the first `depth` letters."""
        while len(open_states) > depth + 1:
            state = number(tuple(open_states.pop()))
            open_states[-1].append((last[len(open_states) - 1], state))

    for path in paths:
        common = len(commonprefix((last, path)))
        settle(common)
        open_states += [[] for _ in path[common:]]
        last = path
    settle(0)
    return arcs, sizes, number(tuple(open_states[0]))
