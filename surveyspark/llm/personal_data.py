"""Personal data in texts: anchors found in one pass, then expanded by small local parsers."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.batches import small_batches

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_URL = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
_ACCOUNT_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SCHEMES = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,19}$")
_ACCOUNT_CUES = ("iban", "IBAN", "Iban", "account", "Account", "ACCOUNT")
_ACCOUNT_REACH = 100  # characters after a cue in which an account may begin
_ACCOUNT_COUNTRIES = {  # by the length of their accounts
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT_OF = {
    country: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{size // 4 - 1}}} ?[A-Z0-9]{{{size % 4}}}(?<! )(?![A-Za-z0-9])")
    for size, countries in _ACCOUNT_COUNTRIES.items()
    for country in countries.split()
}


@lru_cache(1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "at"), ("+", "plus"), ("://", "url"), *((d, "digit") for d in _DIGITS)]:
        found.add_word(word, (kind, len(word)))
    for cue in _ACCOUNT_CUES:
        found.add_word(cue, ("account", len(cue)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(int(d) for d in digits[::-2])) % 10 == 0


def _iban(account: str) -> bool:
    moved = account[4:] + account[:4]
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data in `text`, by start and kind; positions in code points.

    Per kind, matches are leftmost and do not overlap. `done` holds where each kind's last match
    ended, valid or not; the next one begins there or later.
    """
    spans, done = [], [0] * len(KINDS)

    def take(kind: int, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans.append((start, kind, end))

    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= done[1] and (match := _ADDRESS.match(text, at)):
                take(1, at, match.end(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in match[0].split(".")))
            elif at >= done[1]:
                done[1] = _run_end(text, at)  # a later start in this run of digits fails as well
            if at >= done[2]:
                match = _CARD.match(text, at)
                if match:
                    digits = match[0].replace(" ", "").replace("-", "")
                    take(2, at, match.end(), 14 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "at":
            start = at
            while start > done[0] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                take(0, start, match.end(), True)
        elif anchor == "plus":
            if at >= done[3] and (match := _PHONE.match(text, at)):
                take(3, at, match.end(), 10 <= sum(c in _DIGITS for c in match[0]) <= 15)
        elif anchor == "url":
            scheme = _SCHEMES.search(text, max(0, at - 20, done[4]), at)
            if scheme and (match := _USER_URL.match(text, at)):
                take(4, scheme.start(), match.end(), True)
        elif at >= done[5] and (account := _account_after(text, last + 1)):
            take(5, *account, True)
    return sorted(spans)


def _account_after(text: str, cue_end: int) -> tuple[int, int] | None:
    """The first account that begins within reach of a cue and passes its check digits.

    Words such as "number" or "is" may stand between. The country tells where an account ends, as
    capitals or figures that follow it look like more groups of it.
    """
    for begin in _ACCOUNT_START.finditer(text, cue_end, cue_end + _ACCOUNT_REACH + 4):
        match = _ACCOUNT_OF.get(begin[0][:2], _ACCOUNT).match(text, begin.start())
        if match and _iban(match[0].replace(" ", "")):
            return match.span()
    return None


def _run_end(text: str, at: int) -> int:
    while at < len(text) and text[at] in _DIGITS:
        at += 1
    return at


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, spans as an array of (start, kind, end) ordered by start and kind.

    kind is a place in `KINDS`: e-mail addresses, IPv4 addresses, payment cards that pass the
    Luhn check, international phone numbers, URLs that carry a user and password, and bank accounts
    that follow a cue and pass their check digits. Null and empty texts have no span. Repeated
    rows are scanned alike; an empty table gives an empty result.
    """
    rows = small_batches(docs).select(F.col(id_col), F.col(text_col).alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def scan(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                spans = [
                    [dict(zip(("start", "kind", "end"), s)) for s in find_spans(text.as_py() or "")]
                    for text in part.column("text")
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, kind)], names=[id_col, "spans"])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(scan, f"`{id_col}` {id_type}, spans array<struct<start:int,kind:int,end:int>>")
