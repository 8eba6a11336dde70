"""Fill-in-the-middle examples, whitening and shards, compared with plain Python and numpy on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstat.llm import fill_in_middle as fim
from haulstat.llm import sharding, whitening

TEXTS = [
    "the quick brown fox", "", None, "é", "naïve café 🙂🙂 done", "漢字かな交じり文", "a", " \n\t", "1234 + x", "has <M> inside", "ends with <", "<P",
    "x" * 5000, "🙂" * 3000 + "tail", "ab cd " * 4000, "Ünḯcödé", "\u007f\u0080߿ࠀ￿\U00010000",
]


def plain_example(text: str, name: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{name}".encode()).hexdigest()
    a, b, kind, order = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or kind % 100 >= 90:
        return "plain", len(units), None, None, text
    if order % 100 < 20:
        return "spm", len(units), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(units), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_python_and_give_the_text_back(spark):
    rows = [(number * 100 + i, text, "row", i) for number in range(8) for i, text in enumerate(TEXTS)]
    rows += [(None, "no id at all", "row", 1), (5, "twice", "row", 1), (5, "twice", "row", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, made string, row long")  # the last two names clash with the operator's own
    found = fim.fill_in_middle(docs).withColumn("back", fim.restored("output", "form")).collect()
    expected = [(i, text, *plain_example(text or "", "" if i is None else i), text or "") for i, text, _, _ in rows]
    assert sorted(map(str, expected)) == sorted(
        str((r["doc_id"], r["text"], r["form"], r["units"], r["prefix_chars"], r["middle_chars"], r["output"], r["back"])) for r in found
    )
    assert {r["form"] for r in found} == {"plain", "psm", "spm"} and {r["made"] for r in found} == {"row"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [text for text in TEXTS if text])
def test_offsets_convert_both_ways(text):
    index = fim.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    for chars in {0, 1, len(text) // 2, len(text) - 1, len(text)}:
        offset = len(text[:chars].encode())
        assert (index.to_bytes(chars), index.to_chars(offset)) == (offset, chars)


def test_units_are_found_across_blocks(monkeypatch):
    monkeypatch.setattr(fim, "BLOCK", 4)
    text = "ab, cdé  fghijklm🙂n"
    ends = np.cumsum([0] + [len(unit.encode()) for unit in re.findall(r"[A-Za-z]+|[^A-Za-z]", text)])
    starts = fim.unit_starts(np.frombuffer(text.encode(), np.uint8))
    assert [fim.unit_offset(starts, unit) for unit in range(len(ends))] == ends.tolist()


def test_markers_that_run_into_each_other_are_refused():
    for marks in (("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("<P>", ">x", "<M>")):
        with pytest.raises(ValueError):
            fim.Layout(*marks)
    assert fim.Layout("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")


@pytest.mark.parametrize("seed", range(6))
def test_counts_and_leading_eigenpairs_match_numpy(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(2, 40))
    points = rng.standard_normal((200, size)) * rng.uniform(0.5, 20, size)
    matrix = points.T @ points / 200
    exact, basis = np.linalg.eigh(matrix)
    for shift in [*rng.uniform(-1, exact[-1] + 1, 20), 0.0]:
        assert whitening.eigenvalues_above(matrix, shift) == (exact > shift).sum()
    indefinite = matrix - np.diag(rng.uniform(0, exact[-1], size))
    assert whitening.eigenvalues_above(indefinite - np.diag(np.diag(indefinite)), 0.0) == (np.linalg.eigvalsh(indefinite - np.diag(np.diag(indefinite))) > 0).sum()
    values, vectors = whitening.leading_eigenpairs(matrix, 4)
    wanted = min(4, size)
    assert np.allclose(values, exact[::-1][:wanted], rtol=1e-12)
    assert np.allclose(np.abs((vectors * basis[:, ::-1].T[:wanted]).sum(1)), 1, atol=1e-9)


def test_equal_and_missing_variances():
    values, vectors = whitening.leading_eigenpairs(np.diag([5.0, 3.0, 5.0, 5.0, 0.0, 1.0]), 5)
    assert np.allclose(values, [5, 5, 5, 3, 1]) and np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-12)
    line = np.array([1.0, 2.0, 3.0])
    values, vectors = whitening.leading_eigenpairs(np.outer(line, line), 3)
    assert np.allclose(values, [14.0]) and np.allclose(np.abs(vectors[0]), line / 14**0.5)
    assert len(whitening.leading_eigenpairs(np.zeros((3, 3)), 2)[0]) == 0


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(4)
    points = np.round(rng.standard_normal((120, 7)) * [90, 70, 50, 30, 9, 5, 1] + 1e6).astype(int)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(points)] + [(7, points[0].tolist(), "again"), (None, points[1].tolist(), None), (8, [1, 2], "short"), (9, [], "")]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, made string").repartition(5)
    model = whitening.fit_whitening(vectors, 4)
    found = whitening.whiten(vectors, model).collect()
    distinct = np.unique(points, axis=0)
    centred = distinct - distinct.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert len(found) == 122 and model.identity_error < 1e-9 and np.allclose(model.explained, values[::-1][:4] / values.sum())
    for row in found:
        own = np.array(row["vector"])
        assert row["deviation"] == int(((len(distinct) * own - distinct.sum(0)) ** 2).sum())
        assert np.allclose(np.abs(row["whitened"]), np.abs((own - distinct.mean(0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])), atol=1e-8)


def test_whitening_without_vectors_or_variance(spark):
    rows = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [r["whitened"] for r in whitening.whiten(rows, whitening.fit_whitening(rows)).collect()] == [[], []]
    none = rows.limit(0)
    assert whitening.whiten(none, whitening.fit_whitening(none)).count() == 0


def test_shards_hold_the_same_mixture(spark, tmp_path):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}" if i % 5 else None, i) for i in range(1001)] + [(4, "hot", 4)] * 3 + [(None, "hot", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, place long").repartition(6)
    found = sharding.assign_shards(docs, 8).collect()
    assert sorted(map(str, rows)) == sorted(str((r["doc_id"], r["source"], r["place"])) for r in found)
    sizes = Counter(r["shard"] for r in found)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(size))
    for source in {row[1] for row in rows}:
        own = Counter(r["shard"] for r in found if r["source"] == source)
        assert max(own.values()) - min(own.get(shard, 0) for shard in range(8)) <= 3

    # The same order, row by row: shuffled ranks as fractions of their source.
    shuffled = {tuple(r)[:2]: r[2] for r in docs.select("doc_id", "source", F.xxhash64(F.lit(0), "doc_id")).collect()}
    offsets = {r[0]: r[1] % 2**20 / 2**20 for r in docs.select("source", F.xxhash64(F.lit(0), "source")).distinct().collect()}
    order = []
    for source in {row[1] for row in rows}:
        own = sorted((shuffled[row[:2]], str(row[0])) for row in rows if row[1] == source)
        order += [((rank + offsets[source]) / len(own), *key) for rank, key in enumerate(own)]
    assert [key[2] for key in sorted(order)] == [str(r["doc_id"]) for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]

    folder = str(tmp_path / "shards")
    sharding.write_shards(sharding.assign_shards(docs, 8), folder)
    assert Counter(r["shard"] for r in spark.read.parquet(folder).collect()) == sizes


def test_fewer_rows_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "a")], "doc_id long, source string")
    found = sharding.assign_shards(docs, 8).collect()
    assert len({r["shard"] for r in found}) == 3 and {r["slot"] for r in found} == {0}
    assert sharding.assign_shards(docs.limit(0), 8).count() == 0
