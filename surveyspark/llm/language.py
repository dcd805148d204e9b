"""Language identification by cross-parsing entropy.

A text is parsed into the longest phrases that occur in a sample of each language. The
fewer phrases a language needs per letter, weighted by the cost of pointing into its
sample, the better it explains the text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from surveyspark.llm.batches import small_batches, worker_model

UNDETERMINED = "und"
SAMPLE_TEXTS = 120  # texts per language that the sample draws on
PASSAGE_CHARS = 500  # of each of them
SEGMENT = 256  # letters parsed without a new start
_ROWS = 512
_STEP = 7919  # between the places tried for a state's row; odd, so that it reaches all of them
_TRIES = 1000  # before a row gets a place of its own

Samples = tuple[tuple[str, str], ...]


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Samples:
    """((language, sample), ...): a bounded sample of text for each language of `labelled`.

    Takes the first `PASSAGE_CHARS` characters of `SAMPLE_TEXTS` different texts per language,
    chosen by a hash of the text. Rows with a null text or language teach nothing, and neither
    does a passage that the other half of the sample takes for another language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    rows = rows.where(F.length("text") > 0).withColumn("draw", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("draw")
    drawn = rows.select("lang", "draw").distinct().withColumn("rank", F.row_number().over(order))
    drawn = drawn.where(F.col("rank") <= SAMPLE_TEXTS).select("lang", "draw")
    passages = rows.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "draw").agg(
        F.min(F.substring("text", 1, PASSAGE_CHARS)).alias("passage")
    )
    drawn = sorted((row["lang"], row["passage"]) for row in passages.collect())
    halves = [drawn[::2], drawn[1::2]]
    sound = [_rightly_labelled(half, _joined(other)) for half, other in (halves, halves[::-1])]
    return _joined(sorted(sound[0] + sound[1]))


def _joined(passages: list[tuple[str, str]]) -> Samples:
    texts: dict[str, list[str]] = {}
    for lang, passage in passages:
        texts.setdefault(lang, []).append(passage)
    return tuple((lang, " ".join(of_lang)) for lang, of_lang in texts.items())


def _rightly_labelled(passages: list[tuple[str, str]], samples: Samples) -> list[tuple[str, str]]:
    """Passages without those that the samples, made from others, take for another language."""
    judged = _judge([passage for _, passage in passages], samples)[0].to_pylist()
    known = {lang for lang, _ in samples}
    return [p for p, lang in zip(passages, judged) if lang in (p[0], UNDETERMINED) or p[0] not in known]


def identify_languages(
    docs: DataFrame,
    samples: Samples,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per document: `id_col`, the columns named in `carry`, lang_pred, score, known.

    lang_pred is the language whose sample explains the whole text in the fewest weighted
    phrases; the alphabetically first wins ties. It is `und` for a null text or one without a
    letter, and when there is no sample. score, 0 to 1, is the share by which the
    runner-up needs more (1 with a single language). known is the share of letters whose script
    occurs in the samples. Repeated rows are judged alike; an empty table gives an empty result.
    """
    kept = [id_col, *carry]
    added = {"lang_pred": StringType(), "score": DoubleType(), "known": DoubleType()}
    rows = small_batches(docs).select(*kept, F.col(text_col).alias("_text"))
    schema = StructType(rows.schema[:-1].fields + [StructField(name, kind) for name, kind in added.items()])

    def identify(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                judged = _judge(part.columns[-1].to_pylist(), samples)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *judged], names=[*kept, *added])

    return rows.mapInArrow(identify, schema)


def _judge(texts: list[str | None], samples: Samples) -> list[pa.Array]:
    names = [lang for lang, _ in samples]
    labels, scores, known = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    if names:
        classes, machines, costs = worker_model(_machines, samples)
        codes = [_encode(t, classes) for t in texts]
        letters = np.array([np.count_nonzero(c) for c in codes])
        strange = np.array([np.count_nonzero(c == classes.max()) for c in codes])
        bits = _phrases(codes, machines) * costs
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        bits[np.arange(len(bits)), best] = np.inf
        second = bits.min(axis=1)
        some = letters > 0
        scores[some] = 1 - least[some] / second[some]
        known[some] = 1 - strange[some] / letters[some]
        labels = [names[b] if s else UNDETERMINED for b, s in zip(best, some)]
    return [pa.array(labels, pa.string()), pa.array(scores), pa.array(known)]


def _encode(text: str | None, classes: np.ndarray) -> np.ndarray:
    """Classes of the text's letters; each run of anything else becomes one 0."""
    codes = classes[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    repeated = np.zeros(len(codes), bool)
    repeated[1:] = (codes[1:] == 0) & (codes[:-1] == 0)
    return codes[~repeated]


def _phrases(codes: list[np.ndarray], machines: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Number of phrases per text (row) and language (column)."""
    sizes = np.array([len(c) for c in codes])
    owner = np.repeat(np.arange(len(codes)), -(-sizes // SEGMENT))
    starts = np.concatenate([np.arange(0, n, SEGMENT) for n in sizes]) if len(codes) else np.zeros(0, int)
    lengths = np.minimum(SEGMENT, sizes[owner] - starts)
    starts = starts + (np.cumsum(sizes) - sizes)[owner]
    order = np.argsort(-lengths, kind="stable")
    owner, starts, lengths = owner[order], starts[order], lengths[order]
    flat = np.concatenate(codes) if codes else np.zeros(0, np.int64)
    running = np.searchsorted(-lengths, -np.arange(1, SEGMENT + 1), "right")
    counts = np.zeros((len(codes), len(machines)), np.int64)
    for lang, (moves, owners) in enumerate(machines):
        state = np.zeros(len(starts), np.int32)
        ended = np.ones(len(starts), np.int64)  # the phrase that the end of the segment cuts off
        for step in range(SEGMENT):
            n = running[step]
            if not n:
                break
            letter = flat[starts[:n] + step]
            at = state[:n] + letter
            move = np.where(owners[at] == state[:n], moves[at], moves[letter] + 1)
            ended[:n] += move & 3
            state[:n] = move >> 2
        np.add.at(counts[:, lang], owner, ended)
    return counts


def _machines(samples: Samples) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Letter classes, one parsing table per language, and the bits that one phrase costs in each.

    Every letter of any sample is a class of its own. The others share two: one for those of the
    samples' scripts and, as the last, one for those of other scripts.
    """
    letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
    place = {c: i + 1 for i, c in enumerate(letters)}
    other, scripts = len(place) + 1, {_script(c) for c in letters}
    classes = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            classes[code] = place.get(char.lower()[0]) or other + (_script(char) not in scripts)
    encoded = [_encode(text, classes) for _, text in samples]
    return classes, [_parsing_table(e, other + 2) for e in encoded], np.log2([len(e) + 2 for e in encoded])


def _script(letter: str) -> str:
    """The script that a letter's Unicode name begins with, such as LATIN or HANGUL."""
    return unicodedata.name(letter, "").partition(" ")[0]


def _parsing_table(sample: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix automaton of `sample` as (moves, owners), two flat tables over state + letter.

    A move holds the next state times 4, plus the phrases that end before it. The rows of all states
    lie interleaved, as most have a single letter; `owners` tells whose an entry is. Where a state
    has no entry for a letter, the phrase ends and the letter begins the next one by the move of
    state 0, which has all letters.
    """
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in sample.tolist():
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in follow[at]:
            follow[at][letter] = new
            at = link[at]
        if at >= 0:
            to = follow[at][letter]
            if length[at] + 1 != length[to]:
                split = len(follow)
                follow.append(dict(follow[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = split
                while at >= 0 and follow[at].get(letter) == to:
                    follow[at][letter] = split
                    at = link[at]
                to = split
            link[new] = to
        last = new
    size = 1 << (2 * sum(map(len, follow)) + width).bit_length()
    taken, rows = bytearray(size + width), bytearray(size + width)
    taken[:width], rows[0] = b"\1" * width, 1
    place, at = [0] * len(follow), 0
    for state in sorted(range(1, len(follow)), key=lambda s: -len(follow[s])):
        for _ in range(_TRIES):
            if not rows[at] and not any(taken[at + letter] for letter in follow[state]):
                break
            at = (at + _STEP) % size
        else:
            at = len(taken)
            taken.extend(bytes(width))
            rows.extend(bytes(width))
        place[state], rows[at] = at, 1
        for letter in follow[state]:
            taken[at + letter] = 1
    moves, owners = np.zeros(len(taken) + width, np.int32), np.full(len(taken) + width, -1, np.int32)
    moves[:width], owners[:width] = 1, 0  # a letter that the sample lacks is a phrase of its own
    for state, found in enumerate(follow):
        for letter, to in found.items():
            moves[place[state] + letter] = place[to] * 4
            owners[place[state] + letter] = place[state]
    return moves, owners
