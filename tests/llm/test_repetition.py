"""Periodic runs against a search of all periods. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from ovenline.llm.repetition import periodic_runs, runs_of_texts


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - at + period
            if stop > at and length >= max(6, 4 * period):
                if not any(a <= at and at + length <= a + n and period % p == 0 for a, n, p in found):
                    found.append((at, length, period))
            at = stop + 1
    return sorted(found)


def collapsed(words: list[str]) -> str:
    dropped = {i for start, length, period in every_run(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up(rng: random.Random) -> list[str]:
    letters, words = "abcd"[: rng.randint(1, 4)], []
    for _ in range(rng.randint(0, 6)):
        block = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
        words += block * rng.randint(1, 9) + block[: rng.randint(0, len(block))]
    return words * rng.choice([1, 1, 1, 4])


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_a_search_of_all_periods(seed):
    rng = random.Random(seed)
    for _ in range(40):
        texts = [made_up(rng) for _ in range(6)]
        for words, row in zip(texts, runs_of_texts([" ".join(words) for words in texts]).to_pylist()):
            assert [tuple(run.values()) for run in row["runs"]] == every_run(words)
            assert row["collapsed"] == collapsed(words)


def test_odd_and_long_texts(spark):
    long = "x " * 300_000 + "end"
    rows = [(1, None, "r"), (2, "", "r"), (3, " \n\t", "r"), (4, "a b " * 6, "r"), (5, long, "r"), (5, long, "r")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = frame.select("doc_id", "runs", periodic_runs()("text").alias("found")).collect()
    assert [row["runs"] for row in found] == ["r"] * 6
    by_id = {row["doc_id"]: row["found"] for row in found}
    assert all(by_id[i]["runs"] == [] and by_id[i]["collapsed"] == "" for i in (1, 2, 3))
    assert [tuple(run) for run in by_id[4]["runs"]] == [(0, 6, 1)] and by_id[4]["collapsed"] == "a b"
    assert [tuple(run) for run in by_id[5]["runs"]] == [(0, 300_000, 1)] and by_id[5]["collapsed"] == "x end"
    assert frame.limit(0).select(periodic_runs()("text")).collect() == []
