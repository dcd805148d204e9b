"""License mentions in texts: ordered signature rules behind a keyword prefilter."""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.batches import small_batches
from surveyspark.llm.license_rules import Rule, license_rules
from surveyspark.llm.shingles import text_bytes

# Word sequences that always count as a mention, and their labels.
MENTIONS = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_MENTIONED = re.compile(
    rf"(?<![^\x00-\x2F\x3A-\x60\x7B-\x7F])(?:"
    + "|".join("(" + (_GAP + "+").join(words.split()) + ")" for words, _ in MENTIONS)
    + rf")(?![^\x00-\x2F\x3A-\x60\x7B-\x7F])"
)
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[:0x80] = False
_WORD_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True


@lru_cache(1)
def _prefilter() -> tuple[tuple[Rule, ...], ahocorasick.Automaton]:
    """The rules, and an automaton that tells for each keyword which rules it opens."""
    rules, keywords = license_rules(), {}
    for number, rule in enumerate(rules):
        for keyword in rule.keywords:
            keywords.setdefault(keyword, []).append(number)
    found = ahocorasick.Automaton()
    for keyword, numbers in keywords.items():
        found.add_word(keyword, (keyword, tuple(numbers)))
    for words, _ in MENTIONS:
        last = words.split()[-1] if "license" in words else words.split()[0]
        if last not in keywords:
            found.add_word(last, (last, ()))
    found.make_automaton()
    return rules, found


def detect(text: str) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of the license signatures in lower-cased `text`.

    Only rules with a keyword in the text run. They are tried by priority; a match that lies
    inside one already accepted says the same less exactly and is dropped.
    """
    rules, keywords = _prefilter()
    opened = {number for _, (_, numbers) in keywords.iter(text) for number in numbers}
    accepted: list[tuple[int, int, Rule]] = []
    for number in sorted(opened, key=lambda n: (rules[n].priority, n)):
        # Matches of one rule never overlap, so only earlier rules' matches can contain them.
        starts = sorted(a for a, _, _ in accepted)
        reach = list(accumulate((b for _, b, _ in sorted(accepted, key=lambda m: m[:2])), max))
        for match in rules[number].pattern.finditer(text):
            start, end = match.span()
            before = bisect_right(starts, start)
            if not before or reach[before - 1] < end:
                accepted.append((start, end, rules[number]))
    return accepted


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, n_words, mentions, labels, score.

    Words are runs of letters and digits after A-Z became a-z; every character beyond ASCII counts
    as a letter. mentions lists the places of the fixed word sequences in `MENTIONS` as (word,
    label), word being the number of the first word. labels holds the distinct labels of
    mentions and signature rules, sorted; score is the confidence of the surest one, 0 without
    any. Null and empty texts have no word. Repeated rows are judged alike; an empty
    table gives an empty result.
    """
    rows = small_batches(docs).select(F.col(id_col), F.col(text_col).alias("text"))
    mention = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))

    def scan(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                counts, places, labels, scores = _word_counts(part.column("text")), [], [], []
                for text in part.column("text"):
                    found = _scan((text.as_py() or "").translate(_LOWER))
                    for values, value in zip((places, labels, scores), found):
                        values.append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), pa.array(places, mention),
                     pa.array(labels, pa.list_(pa.string())), pa.array(scores, pa.float64())],
                    names=[id_col, "n_words", "mentions", "labels", "score"],
                )

    schema = (
        f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_words bigint, "
        "mentions array<struct<word:bigint,label:string>>, labels array<string>, score double"
    )
    return rows.mapInArrow(scan, schema)


def _scan(text: str) -> tuple[list[dict], list[str], float]:
    if next(_prefilter()[1].iter(text), None) is None:
        return [], [], 0.0
    found = [(m.start(), MENTIONS[m.lastindex - 1][1]) for m in _MENTIONED.finditer(text)]
    signatures = detect(text)
    words = _word_starts(np.frombuffer(text.encode("utf-32-le"), np.uint32)) if found else None
    mentions = [{"word": int(np.searchsorted(words, at)), "label": label} for at, label in found]
    labels = sorted({label for _, label in found} | {rule.label for _, _, rule in signatures})
    return mentions, labels, max([0.8 * bool(found), *(rule.confidence for _, _, rule in signatures)])


def _word_starts(codes: np.ndarray) -> np.ndarray:
    inside = _WORD_BYTE[np.minimum(codes, 0x80)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    return np.flatnonzero(first)


def _word_counts(column: pa.Array) -> np.ndarray:
    """Words per row, counted on the UTF-8 bytes of the whole batch."""
    data, offsets = text_bytes(column)
    inside = _WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[row_starts] = inside[row_starts]
    return np.diff(np.searchsorted(np.flatnonzero(first), offsets)).astype(np.int64)
