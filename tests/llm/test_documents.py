"""Document jobs against brute force, on small made-up rows with nulls, repeats and clashing column names."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablelens.llm import similar_texts
from tablelens.llm.benchmark_text import find_benchmark_text
from tablelens.llm.repeated_passages import cut_repeated_passages
from tablelens.llm.similar_texts import group_similar, keep_one_of_similar

SCHEMA = "doc_id long, text string, spans string, n_words int"


def _texts() -> list[tuple]:
    """Made-up texts: random words, near and exact copies, shared passages, odd rows."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    shared = draw.choices(words, k=30)
    rows = []
    for i in range(60):
        text = draw.choices(words, k=draw.choice([3, 12, 13, 14, 40, 120]))
        if i % 4 == 1:
            text = rows[-1][1].split()
            for _ in range(i % 7):
                text[draw.randrange(len(text))] = draw.choice(words)
        if i % 5 == 0:
            text[2:2] = shared[: draw.choice([12, 13, 30])]
        rows.append((i, " ".join(text)))
    rows += [(100, None), (101, ""), (102, " \n\t "), (103, "One two"), (104, "one TWO"), (None, rows[5][1]), (5, rows[5][1]),
             (7, "another text of a repeated id " * 4), (105, "same " * 50), (106, "x y é " * 20)]
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "kept", 1) for i, text in _texts()], SCHEMA).repartition(5)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda x: x[0].lower(), text or "")


def test_repeated_passages(docs):
    split = [(i, (text or "").encode().split()) for i, text in _texts()]
    first: dict = {}
    for i, x in split:
        for k in range(len(x) - 12):
            if i is not None:
                first[tuple(x[k:k + 13])] = min(i, first.get(tuple(x[k:k + 13]), i))
    want = Counter()
    for i, x in split:
        gone = {k + j for k in range(len(x) - 12) if i is not None and first[tuple(x[k:k + 13])] < i for j in range(13)}
        want[i, len(x), len(gone), " ".join(w.decode() for k, w in enumerate(x) if k not in gone)] += 1
    got = cut_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "spans", "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").encode().decode().split(" ")) if r.n_removed else
                    b" ".join((r.text or "").encode().split()).decode()) for r in got.collect()) == want
    assert sum(gone > 0 for _, _, gone, _ in want) > 5


def test_similar_texts(docs):
    sets = []
    for i, text in _texts():
        x = _lower(text).encode().split()
        sets.append((i, frozenset(tuple(x[k:k + 5]) for k in range(max(1, len(x) - 4))) if x else frozenset()))
    group = list(range(len(sets)))
    for a, (i, x) in enumerate(sets):
        for b, (j, y) in enumerate(sets[:a]):
            if x and i is not None and j is not None and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[a] if g == group[b] else g for g in group]
    low = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(x), low[g]) for (i, x), g in zip(sets, group))
    rows = group_similar(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == want
    kept = keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    singles = {low[g] for g in group if low[g] is not None}
    assert {r.doc_id for r in kept.collect()} - {None} == singles


def test_similar_texts_in_repeated_rows(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = {}  # made up: of each ten, the first two are alike; the next two share a passage that no other text holds
    for i in range(0, 50, 10):
        texts |= {i + k: f"{words(f'same{i}x', 90)} {words(f'own{i + k}x', 14)}" for k in (0, 1)}
        for k in (2, 3):
            common = words(f"common{i + k}x", 60)
            texts[i + k] = f"{words(f'passage{i}x', 10)} {common}"
            texts |= {i + j: f"{common} {words(f'own{i + j}x', 60)}" for j in (k + 2, k + 4, k + 6)}
    rows = spark.sparkContext.parallelize(list(texts.items()) * 3, 3)  # each partition holds every row once
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    want = {i: i - (i % 10 == 1) for i in texts}
    assert Counter((r.doc_id, r.component_id) for r in group_similar(copies).collect()) == {x: 3 for x in want.items()}
    assert sorted(r.doc_id for r in keep_one_of_similar(copies).collect()) == sorted(set(want.values()))


def test_similar_texts_with_ids_of_any_size(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(2**63 - 1, text, 0, 1), (-2**63, f"{text} more", 1, 2), (2**60, "Something else.", 2, 3), (None, text, 3, 4), (5, None, 4, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ref int, row int")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in group_similar(docs).collect()}
    assert got == {(2**63 - 1, 36, -2**63), (-2**63, 37, -2**63), (2**60, 1, 2**60), (None, 36, None), (5, 0, 5)}
    kept = keep_one_of_similar(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=lambda x: x[3]) == [x for x in rows if x[3] != 1]


def test_orders_remove_pairs_before_sets_are_compared(monkeypatch):
    draw, compared = np.random.default_rng(1), []
    rows = []
    for i in range(300):
        own = draw.choice(10**9, 40, replace=False)
        common = 36 if i % 3 == 0 else 4  # of 40, so that only each third pair is alike
        other = np.concatenate([own[:common], draw.choice(10**9, 40 - common) + 10**9])
        rows.append((2 * i, 2 * i + 1, 40, 40, 11, 11, own, other))
    batch = pa.RecordBatch.from_arrays([pa.array(list(x)) for x in zip(*rows)],
                                       names=["a", "b", "n_a", "n_b", "lead_a", "lead_b", "shared_a", "shared_b"])
    common = similar_texts._common
    monkeypatch.setattr(similar_texts, "_common", lambda x, y, pairs: compared.append(pairs) or common(x, y, pairs))
    found = pa.Table.from_batches(similar_texts._compare([batch])).column("a").to_pylist()
    assert found == [2 * i for i in range(0, 300, 3)]
    assert compared[0] == 300 and compared[1] < 260 and compared[2] < 220  # of 200 pairs that aren't alike, the orders remove over 80


def test_benchmark_text(spark, docs):
    texts = dict((i, t) for i, t in _texts() if i is not None)
    items = [(1, texts[0]), (2, "ONE, two!"), (3, None), (4, "..."), (1, texts[0]), (5, " ".join((texts[20] or "").split()[:13])), (None, "same")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict = {}
    for item, text in items:
        x = pattern.findall(_lower(text))
        for k in range(max(1, len(x) - 12) if x else 0):
            windows.setdefault(tuple(x[k:k + 13]), set()).add(item)
    want = Counter()
    for i, text in _texts():
        x, hit, found = pattern.findall(_lower(text)), set(), set()
        for window, own in windows.items():
            for k in range(len(x) - len(window) + 1):
                if tuple(x[k:k + len(window)]) == window:
                    found |= own - {None}
                    hit.update(range(k, k + len(window)))
        want[i, len(x), len(hit), tuple(sorted(found))] += 1
    got = find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert all(r.n_hit == sum(size for _, size in r.spans) for r in got)


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert cut_repeated_passages(none).count() == keep_one_of_similar(none).count() == find_benchmark_text(none, items).count() == 0
