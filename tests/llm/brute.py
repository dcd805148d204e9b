"""Plain row-by-row versions of what the corpus operators compute."""

import re
from collections import Counter, defaultdict

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def smallest_reachable(ids, links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    component = {}
    for start in sorted(ids):
        if start not in component:
            todo = [start]
            while todo:
                at = todo.pop()
                if at not in component:
                    component[at] = start
                    todo += near[at]
    return component


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def similar_pairs(sets, percent):
    owners, common = defaultdict(list), Counter()
    for key, own in sets.items():
        for shingle in own:
            owners[shingle].append(key)
    for keys in owners.values():
        common.update((a, b) for i, a in enumerate(keys) for b in keys[i + 1 :])
    return [(a, b) for (a, b), n in common.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]


def spans(text, pattern, valid):
    return [(m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m)]


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        doubled = int(digit) * (1 + place % 2)
        total += doubled - 9 * (doubled > 9)
    return total % 10 == 0
