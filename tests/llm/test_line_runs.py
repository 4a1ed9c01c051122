"""Shared lines against a plain count, on small tables made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bizlens.llm.line_runs import LineRuns, drop_shared_lines, long_lines

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_lines string"


def key(line):
    return line.strip(BLANKS).translate(LOWER)


def texts():
    """Passages shared by two to eighty texts, in other cases and with blanks, among lines of their own."""
    rng = random.Random(2)
    shared = [f"passage {i} " + "x" * rng.choice([10, 28, 29, 30, 31, 60]) for i in range(12)] + ["É" * 40, "é" * 40, "", "   "]
    rows = []
    for i in range(200):
        lines = [rng.choice([f" {p}\t", p.upper(), p]) for j, p in enumerate(shared) if rng.random() < (j + 1) / 30]
        lines += [f"line {i}.{j} of its own, long enough to be counted as one" for j in range(rng.randint(0, 3))]
        rng.shuffle(lines)
        rows.append("\n".join(lines))
    return [*rows, None, "", "\n\n", "\n".join([shared[5]] * 3 + [str(i) * 50 for i in range(3000)])]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, "kept elsewhere") for i, t in enumerate(texts())]
    return made + [made[7], made[7], (None, made[9][1], None), (None, "no id " * 10, None)]


def expected(rows, min_docs=5):
    count, last = Counter(), defaultdict(lambda: -1)
    for doc, text, _ in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            if len(k) >= 40:
                count[k] += 1
                last[k] = max(last[k], -1 if doc is None else doc)
    out = Counter()
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if count[key(x)] < min_docs or last[key(x)] == (-1 if doc is None else doc)]
        out[doc, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


@pytest.mark.parametrize("batches", [1, 7])
def test_shared_lines_stay_in_the_last_document_only(spark, rows, batches):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    cleaned = drop_shared_lines(docs, batches=batches)
    assert cleaned.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    got = Counter((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in cleaned.collect())
    assert got == expected(rows)


def test_runs_merge_by_levels_and_skip_lines_known_as_shared(spark):
    runs = LineRuns(spark, min_docs=2, fanout=2)
    text = "a line that comes back in every one of the batches"
    for doc in (9, 7, 5):
        batch = spark.createDataFrame([(doc, text), (doc - 1, text)], "doc_id long, text string")
        runs.add(batch.select("doc_id", F.inline(long_lines(F.col("text"), 40))))
    assert [len(level) for level in runs.levels] == [1, 1]
    stored = [spark.table(name).count() for level in runs.levels for name in level]
    assert stored == [0, 1]
    assert [r["last_doc"] for r in runs.shared_lines().collect()] == [9]
    runs.forget()


def test_no_documents(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
