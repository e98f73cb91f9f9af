"""Periodic runs of words, found on a grammar of the text.

A run is a stretch of words that repeats with its smallest period at least four
times and is at least six words long. Re-Pair turns the word ids of a batch of texts into a
grammar: repeated pairs of neighbouring symbols become rules until no pair
repeats; what is then left of each text is joined pairwise into a balanced tree. Every
run crosses the boundary between the two halves of some rule, so each rule is
searched once, at its boundary, however often it occurs. What is found is carried
over to all places where the rule occurs, and overlapping finds of one period merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ovenline.llm.texts import text_function

FEWEST_WORDS = 6
FEWEST_REPEATS = 4
SEARCHED_AT_ONCE = 1 << 20
SLICE_BYTES = 2 << 20
RUN = "struct<start:bigint,length:bigint,period:bigint>"


class Rules(NamedTuple):
    """Rules at one of their occurrences: where the halves begin and end in the words."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def joined(parts: list[tuple[np.ndarray, ...]], width: int) -> list[np.ndarray]:
    """Column-wise concatenation of tuples of arrays."""
    return [np.concatenate([np.empty(0, np.int64), *(part[i] for part in parts)]) for i in range(width)]


def chosen_pairs(at: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Marks the repeated pairs to replace: those more frequent than the pairs they overlap.

    Pairs begin at ``at``. Ties go to the larger key. Of overlapping copies of one pair
    every second is taken.
    """
    touch = at[1:] == at[:-1] + 1
    same = touch & (keys[1:] == keys[:-1])
    first_wins = (counts[:-1] > counts[1:]) | ((counts[:-1] == counts[1:]) & (keys[:-1] > keys[1:]))
    beats_next = np.append(~touch | same | first_wins, True)
    beats_previous = np.append(True, ~touch | same | ~first_wins)
    places = np.arange(len(at))
    copies_from = np.maximum.accumulate(np.where(np.append(False, same), 0, places))
    return beats_next & beats_previous & ((places - copies_from) % 2 == 0)


def pair_rules(words: np.ndarray, last: np.ndarray) -> Iterator[tuple[Rules, np.ndarray, np.ndarray]]:
    """All rules of the grammar, with the rule and place of each of their occurrences.

    ``last`` marks the last word of each text; no pair reaches over it.
    """
    symbols, starts, ends, last = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1), last.copy()
    fresh, next_symbol = np.ones(len(words), bool), int(words.max(initial=0)) + 1
    while True:
        # Only pairs with a new symbol, or repeated when last counted, can repeat now.
        at = np.flatnonzero(fresh[:-1] & ~last[:-1])
        keys = symbols[at] << 32 | symbols[at + 1]
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        counts = counts[which]
        at, keys, counts = (a[counts > 1] for a in (at, keys, counts))
        if not len(at):
            break
        fresh[:] = False
        fresh[at] = True
        chosen = chosen_pairs(at, keys, counts)
        taken = at[chosen]
        _, examples, rule = np.unique(keys[chosen], return_index=True, return_inverse=True)
        shown = taken[examples]
        yield Rules(starts[shown], ends[shown], ends[shown + 1]), rule, starts[taken]
        symbols[taken], ends[taken], last[taken] = next_symbol + rule, ends[taken + 1], last[taken + 1]
        next_symbol += len(examples)
        fresh[taken] = True
        fresh[np.maximum(taken - 1, 0)] = True
        kept = np.ones(len(symbols), bool)
        kept[taken + 1] = False
        symbols, starts, ends, last, fresh = (a[kept] for a in (symbols, starts, ends, last, fresh))
    # What is left holds no repeated pair: a balanced tree whose rules occur once.
    while len(starts) and not last.all():
        begins = np.append(True, last[:-1])
        places = np.arange(len(starts))
        first = np.maximum.accumulate(np.where(begins, places, 0))
        left = np.flatnonzero(((places - first) % 2 == 0) & ~last)
        yield Rules(starts[left], ends[left], ends[left + 1]), np.arange(len(left)), starts[left]
        ends[left], last[left] = ends[left + 1], last[left + 1]
        kept = np.ones(len(starts), bool)
        kept[left + 1] = False
        starts, ends, last = starts[kept], ends[kept], last[kept]


def same_words(words: np.ndarray, a: int, b: int, most: int, step: int) -> int:
    """How many words agree from ``a`` and ``b`` on, at most ``most``, going forward (1) or back (-1)."""
    done, size = 0, 64
    while done < most:
        size = min(size * 2, most - done)
        reach = np.arange(done, done + size) * step
        apart = np.flatnonzero(words[a + reach] != words[b + reach])
        if len(apart):
            return done + int(apart[0])
        done += size
    return most


def candidates(words: np.ndarray, rules: Rules) -> np.ndarray:
    """Rows (rule, period, place) wherever one half may hold two periods next to the boundary.

    The word at ``place`` equals the one a period later, and a run over the boundary
    holds both. Of such a run any word equals the one a period on; a few words spread
    over the period are compared, which leaves next to none but true repetitions.
    """
    start, middle, end = rules
    most = (end - start) // FEWEST_REPEATS
    found = []
    for half, side in (((end - middle) // 2, 1), ((middle - start) // 2, -1)):
        periods = np.minimum(half, most)
        rule = np.repeat(np.arange(len(start)), periods)
        period = np.arange(len(rule)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
        inner = middle[rule] - (side < 0)  # the word of this half next to the boundary
        outer = inner - side
        for far in (None, 0, 1, 2, 3, 4, 5, 6, 7, 8):
            at = outer if far is None else inner + side * ((period - 1) * far // 8)
            agree = words[at] == words[at + side * period]
            rule, period, inner, outer = rule[agree], period[agree], inner[agree], outer[agree]
        found.append((rule, period, np.minimum(outer, outer + side * period)))
    return np.unique(np.stack(joined(found, 3), 1), axis=0)


def crossing_runs(words: np.ndarray, rules: Rules) -> tuple[np.ndarray, Runs]:
    """The runs inside each rule that cross its boundary, with the number of the rule."""
    found, current, known = [], -1, []
    for rule, period, place in candidates(words, rules).tolist():
        if rule != current:
            current, known = rule, []
            start, middle, end = (int(a[rule]) for a in rules)
        # Inside a stretch with a period that divides this one there is nothing new.
        if any(period % p == 0 and s <= place and place + period < e for s, e, p in known):
            continue
        before = same_words(words, place, place + period, place - start + 1, -1)
        after = same_words(words, place, place + period, end - place - period, 1)
        begin, stop = place - before + 1, place + after + period
        known.append((begin, stop, period))
        if begin < middle < stop and stop - begin >= max(FEWEST_WORDS, FEWEST_REPEATS * period):
            found.append((rule, begin, stop, period))
    table = np.array(found, np.int64).reshape(-1, 4)
    return table[:, 0], Runs(*table[:, 1:].T)


def in_parts(rules: Rules) -> Iterator[slice]:
    """Slices of rules that have about ``SEARCHED_AT_ONCE`` words together."""
    sizes = np.cumsum(rules.end - rules.start)
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + SEARCHED_AT_ONCE, side="right")))
        yield slice(start, stop)
        start = stop


def everywhere(runs: Runs, rule: np.ndarray, rules: Rules, which: np.ndarray, places: np.ndarray) -> Runs:
    """The runs of rules carried over to all ``places`` at which the rules ``which`` occur."""
    order = np.argsort(which, kind="stable")
    first, after = (np.searchsorted(which[order], rule, side=side) for side in ("left", "right"))
    copies = after - first
    run = np.repeat(np.arange(len(rule)), copies)
    copy = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(first, copies)
    shift = places[order[copy]] - rules.start[rule[run]]
    return Runs(runs.start[run] + shift, runs.end[run] + shift, runs.period[run])


def merged(runs: Runs) -> Runs:
    """Maximal runs in order of start, then period: finds of one period that share a period or more are one run."""
    order = np.lexsort((runs.start, runs.period))
    start, end, period = (a[order] for a in runs)
    if not len(start):
        return Runs(start, end, period)
    # Ends grow along the text; periods are kept apart by an offset larger than any end.
    offset = period * (int(end.max()) + 1)
    reached = np.maximum.accumulate(end + offset) - offset
    new = np.append(True, (period[1:] != period[:-1]) | (start[1:] + period[1:] > reached[:-1]))
    first = np.flatnonzero(new)
    start, end, period = start[first], np.maximum.reduceat(end, first), period[first]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])


def find_runs(words: np.ndarray, last: np.ndarray) -> Runs:
    """All periodic runs in texts laid end to end as word ids; ``last`` marks the last word of each."""
    found = []
    for rules, which, places in pair_rules(words, last):
        long = np.flatnonzero(rules.end - rules.start >= FEWEST_WORDS)
        wide = Rules(*(a[long] for a in rules))
        for part in in_parts(wide):
            rule, runs = crossing_runs(words, Rules(*(a[part] for a in wide)))
            if len(rule):
                found.append(everywhere(runs, long[part][rule], rules, which, places))
    return merged(Runs(*joined(found, 3)))


def repeated_words(runs: Runs, count: int) -> np.ndarray:
    """Marks the words that some run holds after its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.end, -1)
    return np.cumsum(change[:-1]) > 0


def runs_of_texts(texts: list[str]) -> pa.Array:
    """Runs and collapsed text of each of the texts."""
    split = [text.encode().split() for text in texts]
    ends = np.cumsum([0, *map(len, split)])
    flat = [word for words in split for word in words]
    ids = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy() if flat else np.empty(0, np.int32)
    last = np.zeros(len(flat), bool)
    last[ends[1:][np.diff(ends) > 0] - 1] = True
    runs = find_runs(ids, last)
    kept = ~repeated_words(runs, len(flat))
    collapsed = [b" ".join(compress(words, kept[start:end])) for words, start, end in zip(split, ends, ends[1:])]
    parts = pa.StructArray.from_arrays(
        [
            pa.array(runs.start - ends[np.searchsorted(ends, runs.start, side="right") - 1]),
            pa.array(runs.end - runs.start),
            pa.array(runs.period),
        ],
        ["start", "length", "period"],
    )
    bounds = pa.array(np.searchsorted(runs.start, ends).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(bounds, parts), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"]
    )


def periodic_runs():
    """Column function: the periodic runs of a text and the text without their repeats.

    Words are parted by ASCII white space. ``runs`` lists start (word number from
    0), length and smallest period in words, by start, then period. ``collapsed``
    keeps of every run only the first period, its words joined by one space. A null
    or wordless text has no runs and an empty collapsed text.
    """
    return text_function(runs_of_texts, f"runs array<{RUN}>, collapsed string", SLICE_BYTES)
