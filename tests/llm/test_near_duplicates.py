"""Near-duplicate groups against comparing every pair of shingle sets."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from panelforge.llm.near_duplicates import _maybe_wanted, near_duplicate_groups
from tests.llm.conftest import words


def brute_groups(rows: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows.items():
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(sorted(rows), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in rows}


def test_matches_every_pair(spark, documents):
    base = {r.doc_id: r.text for r in documents.collect()}
    # Made-up chains of copies: each step replaces a few words of the step before.
    seed = [f"word{k}" for k in range(120)]
    for step in range(30):
        seed[(step * 4) % 120] = f"new{step}"
        base[10_000 + step] = " ".join(seed)
    want = brute_groups(base)
    df = spark.createDataFrame(list(base.items()), "doc_id bigint, text string")
    got = near_duplicate_groups(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_copies_that_only_resemble_their_original(spark):
    # Made-up copies: each changes 4 words of 200, so two copies share too little to be linked themselves.
    original = [f"word{k}" for k in range(200)]
    rows = [(0, " ".join(original))]
    for i in range(1, 1001):
        copy = list(original)
        for k in range(4):
            copy[(i * 7 + k * 50 + i // 50 * k) % 190 + 5] = f"new{i}x{k}"
        rows.append((i, " ".join(copy)))
    want = brute_groups(dict(rows[:1] + rows[1::40]))
    assert {component for _, component in want.values()} == {0}
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_odd_rows(odd_documents):
    got = near_duplicate_groups(odd_documents).collect()
    assert len(got) == 13
    by = {(r.doc_id, r.n_shingles): r for r in got}
    assert by[1, 6].component_id == 1 and by[None, 6].component_id == 1 and not by[None, 6].kept
    assert by[2, 0].kept and by[3, 0].kept and by[4, 0].component_id == 4 and by[None, 0].kept
    assert by[6, 1].component_id == 5 and not by[6, 1].kept
    assert {r.component_id for r in got if r.doc_id in (7, 8)} == {7}


def test_empty_table(documents):
    assert near_duplicate_groups(documents.limit(0)).count() == 0


def shuffled(spark) -> Counter:
    """Bytes on disk of every shuffle of the session."""
    sizes = Counter()
    for folder in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs():
        for path, _, names in os.walk(folder.getPath()):
            for name in names:
                if name.startswith("shuffle_") and name.endswith(".data"):
                    sizes[name.split("_")[1]] += os.path.getsize(os.path.join(path, name))
    return sizes


def test_texts_without_relatives_stay_where_they_are(spark):
    # Made-up texts of random words, all different but for one copy.
    numbers = np.random.default_rng(3).integers(0, 1 << 40, (400, 2000))
    rows = [(i, " ".join(map(str, row))) for i, row in enumerate(numbers.tolist())]
    rows.append((400, rows[0][1] + " end"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).checkpoint()
    before = shuffled(spark)
    got = near_duplicate_groups(docs).collect()
    assert [r.doc_id for r in got if not r.kept] == [400]
    largest = max(size for k, size in shuffled(spark).items() if k not in before)
    assert largest < sum(len(text) for _, text in rows) / 4


def test_every_wanted_text_passes(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("text_key"))
    passed = {r.id for r in _maybe_wanted(rows, rows.where("id % 5 = 0")).collect()}
    assert passed >= set(range(0, 20_000, 5)) and len(passed) < 4100
