"""Stretches of text that repeat with a period: a word, phrase or passage at least four times in a row.

The words of a stretch are compressed to a grammar whose rules each join two neighbours, frequent
pairs first. Every repetition crosses the seam of the smallest symbol that holds it, so it is
enough to look once at the seam of each distinct symbol and to carry what is found there to all
places of that symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS_TYPE = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading elements in which ``a`` and ``b`` agree."""
    done, size, end = 0, 16, min(len(a), len(b))
    while done < end:
        differ = a[done:min(done + size, end)] != b[done:min(done + size, end)]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, size = done + size, size * 4
    return end


def _runs_at_seam(words: np.ndarray, seam: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs in ``words`` that reach over ``seam``.

    The word before the seam recurs one period later or earlier, which leaves few periods to try.
    """
    before, longest = seam - 1, len(words) // LEAST_PERIODS
    near = max(0, before - longest)
    places = np.flatnonzero(words[near:before + longest + 1] == words[before]) + near - before
    found: dict[tuple[int, int], int] = {}
    for shift in sorted(places[places != 0].tolist(), key=lambda s: (abs(s), -s)):
        period = abs(shift)
        at = min(before, before + shift)
        if any(start <= at and at + period < end and period % shorter == 0 for (start, end), shorter in found.items()):
            continue
        start = at + 1 - _agreement(words[at::-1], words[at + period:period - 1 if period else None:-1])
        end = at + period + _agreement(words[at:], words[at + period:])
        if end > seam and end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            found.setdefault((start, end), period)
    return [(start, end - start, period) for (start, end), period in found.items()]


def _rules(words: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """Compress ``words`` to one symbol and yield each distinct joined pair of symbols: all places where it
    starts, the length of its first part and its whole length, in words.

    A round joins every pair that occurs more often than the pairs it overlaps with; equal counts are
    ordered by a hash of the pair, so repeated passages are cut alike wherever they stand.
    """
    symbols = np.unique(words, return_inverse=True)[1].astype(np.int64)
    starts, fresh = np.arange(len(words) + 1), len(words)
    while len(symbols) > 1:
        pairs = symbols[:-1] * (2 * len(words)) + symbols[1:]
        _, kind, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        mixed = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        rank = np.concatenate([[-1.0], counts[kind] + mixed / 2.0 ** 33, [-1.0]])
        same = np.concatenate([[False], pairs[1:] == pairs[:-1], [False]])
        index = np.arange(len(pairs))
        into_same = index - np.maximum.accumulate(np.where(same[:-1], 0, index))
        joined = np.flatnonzero((same[:-1] | (rank[1:-1] > rank[:-2])) & (same[1:] | (rank[1:-1] > rank[2:])) & (into_same % 2 == 0))
        _, first, kind = np.unique(pairs[joined], return_index=True, return_inverse=True)
        order = np.argsort(kind, kind="stable")
        places = np.split(starts[joined[order]], np.cumsum(np.bincount(kind))[:-1])
        for at, where in zip(joined[first].tolist(), places):
            yield where, int(starts[at + 1] - starts[at]), int(starts[at + 2] - starts[at])
        symbols[joined] = fresh + kind
        fresh += len(first)
        keep = np.ones(len(symbols) + 1, bool)
        keep[joined + 1] = False
        symbols, starts = symbols[keep[:-1]], starts[keep]


def _runs_in_stretch(words: np.ndarray) -> np.ndarray:
    """All maximal runs of ``words`` as rows of start, length and period."""
    found = []
    for places, first_part, length in _rules(words):
        if length >= LEAST_WORDS:
            for start, size, period in _runs_at_seam(words[places[0]:places[0] + length], first_part):
                found.append(np.stack([places + start, np.full(len(places), size), np.full(len(places), period)], axis=1))
    if not found:
        return np.empty((0, 3), np.int64)
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    # Runs cut off at the edge of a symbol lie inside the whole run of that period.
    end = runs[:, 0] + runs[:, 1] + runs[:, 2] * (len(words) + 1)
    return runs[end > np.concatenate([[-1], np.maximum.accumulate(end)[:-1]])]


def _stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Parts of a text outside of which no run can lie.

    All words of a run but those of its last period recur within one period.
    """
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words))
    follows = words[order[1:]] == words[order[:-1]]
    again[order[:-1][follows]] = (order[1:] - order[:-1])[follows]
    parts, period = [], 1
    while LEAST_PERIODS * period <= len(words):
        late = np.concatenate([[-1], np.flatnonzero(again >= 2 * period), [len(words)]])
        least = max(LEAST_WORDS - 1, (LEAST_PERIODS - 1) * period)
        long = np.flatnonzero(np.diff(late) > least)
        parts += [(int(late[i]) + 1, min(len(words), int(late[i + 1]) + 2 * period)) for i in long]
        period *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(parts):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in a list of words, by start and period.

    A run is a stretch with smallest period q, at least ``LEAST_WORDS`` and four times q words long,
    that neither neighbouring word extends.
    """
    if len(words) < LEAST_WORDS:
        return []
    seen: dict = {}
    codes = np.asarray([seen.setdefault(w, len(seen)) for w in words])
    if len(seen) == len(words):
        return []
    return sorted((start + int(s), int(length), int(period)) for start, end in _stretches(codes)
                  for s, length, period in _runs_in_stretch(codes[start:end]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept).tolist()]).decode()


def _find(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        words = text.encode().split()
        runs = periodic_runs(words)
        rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], _collapsed(words, runs)))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def find_runs(text: Column) -> Column:
    """The periodic runs of a text and the text with one period of each left.

    Words are what stands between ASCII white space, numbered from 0; ``collapsed`` joins the words
    that stay by single spaces. Runs may overlap. Null and empty texts have no words and no runs.
    """
    return F.pandas_udf(_find, RUNS_TYPE)(F.coalesce(text, F.lit("")))


def with_strongest_run(documents: DataFrame, runs: str = "runs") -> DataFrame:
    """Add ``strongest``, the run with the most periods; the earliest, then shortest period on ties."""
    best = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    return documents.withColumn("strongest", best)
