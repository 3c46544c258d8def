"""Manifests, archives and vector codes against plain versions of themselves, over small made-up
rows with NULLs, repeated rows, empty and long texts, and clashing column names."""

import base64
import hashlib
import io
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from evenkeel.llm import merkle, vector_codes, warc

CLASHING = ("tree", "place", "size", "digest", "id", "key", "content", "code", "error", "refers_to", "copies")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][n : n + 2]) for n in range(0, len(out[-1]), 2)])
    return out


def siblings(tree, at):
    return [lev[(at >> up) ^ 1] for up, lev in enumerate(tree[:-1]) if (at >> up) ^ 1 < len(lev)]


@pytest.mark.parametrize("block", [merkle.LEVELS, 2])  # small blocks: the few rows give a tall tree
def test_manifest_equals_a_plain_tree(spark, block):
    rng = random.Random(1)
    rows = [(n, rng.choice(["en", "é", "a:b", "", None]), rng.choice([None, "", "x" * n])) for n in range(150)]
    rows += [(200, "en", "twice")] * 2 + [(None, None, None), (300, "alone", "y")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    expected = []
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in groups:
        members = sorted((r for r in rows if r[1] == group), key=lambda r: -1 if r[0] is None else r[0])
        trees.append((members, levels([sha(*map(encode, r)) for r in members])))
    top = levels([tree[-1][0] for _, tree in trees])
    for at, (members, tree) in enumerate(trees):
        for n, row in enumerate(members):
            expected.append((row[0], tree[0][n], tree[-1][0], top[-1][0], siblings(tree, n) + siblings(top, at)))
    altered = F.when(F.col("doc_id") % 5 == 0, merkle.leaf_digest([F.lit("other")]))
    clashing = df.withColumns({c: F.lit("own") for c in CLASHING})
    got = merkle.prove_rows(clashing, ["doc_id", "lang", "text"], "lang", "doc_id", claimed=altered, levels=block).collect()
    order = lambda r: (str(r[0]), str(r[4]))
    assert sorted((tuple(r)[:5] for r in got), key=order) == sorted(expected, key=order)
    assert all((r["folded_root"] == r["root"]) == (r["id"] is None or r["id"] % 5 != 0) for r in got)


def test_manifests_of_one_row_and_of_none(spark):
    df = spark.createDataFrame([(1, "en")], "doc_id long, lang string")
    row = merkle.prove_rows(df, ["doc_id"], "lang", "doc_id").first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == sha("1:1")
    assert row["siblings"] == []
    assert merkle.prove_rows(df.limit(0), ["doc_id"], "lang", "doc_id").count() == 0


def test_missing_nodes_are_the_fewest():
    assert merkle.missing_nodes(8, 0, {0, 1, 4}) == [(0, 5), (1, 1), (1, 3)]
    assert merkle.missing_nodes(5, 0, {4}) == [(2, 0)]
    assert merkle.missing_nodes(8, 0, set(range(8))) == merkle.missing_nodes(1, 0, {0}) == []


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: copies, empty ones, one longer than a bundle, and text like a record's own."""
    rng = random.Random(7)
    long = "".join(rng.choice("abcdefgh ü") for _ in range(3_000_000))
    texts = ["same", "same", None, "", "WARC/1.1\r\n\r\n\r\n", long, "same", long, "é"]
    rows = [(n, f"http://made.example/{n} \r\nX: y", t) for n, t in enumerate(texts)]
    rows += [(20, None, "twice"), (20, None, "twice"), (None, None, "same"), (None, None, "no id")]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string").withColumns(
        {c: F.lit("own") for c in CLASHING})


@pytest.mark.parametrize("least", [0, 1])
def test_archives_give_back_every_page(spark, pages, tmp_path, least):
    rows, df = pages
    path = str(tmp_path / "archive")
    warc.write_archive(df, path, date="2020-01-01T00:00:00Z", least_bytes=least)
    last = {}
    for n, _, text in rows:
        last[text or ""] = max(last.get(text or "", -1), -1 if n is None else n)
    expected = []
    for n, _, text in rows:
        data = (text or "").encode()
        copy = len(data) >= least and last[text or ""] not in (n, -1)
        expected.append((n, "revisit" if copy else "response", last[text or ""] if copy else None, len(data),
                         base64.b32encode(hashlib.sha1(data).digest()).decode(), None if copy else data))
    got = [(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"],
            None if r["payload"] is None else bytes(r["payload"])) for r in warc.read_archive(spark, path).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    ids = spark.createDataFrame([(5,), (7,), (7,), (99,)], "id long")
    found = {r["record_id"]: r for r in warc.read_pages(spark, path, ids).collect()}
    assert set(found) == {5, 7} and found[5]["refers_to"] == 7 and bytes(found[7]["payload"]) == rows[7][2].encode()
    assert found[7]["url"] == "http://made.example/7%20%0D%0AX:%20y"


def test_bundles_are_plain_zstandard(spark, pages, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(pages[1].where("page_id < 5"), path, date="2020-01-01T00:00:00Z")
    for row in spark.read.parquet(path).collect():
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(row["content"]), read_across_frames=True).read()
        at, ids = 0, []
        while at < len(whole):
            record, at = warc.read_record(whole, at)
            ids.append(record.record_id)
        assert ids == [r["record_id"] for r in row["records"]]
    warc.write_archive(pages[1].limit(0), str(tmp_path / "none"), date="2020-01-01T00:00:00Z")
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_a_damaged_record_is_noticed():
    record = warc.Record(1, "response", None, warc.payload_digest(hashlib.sha1(b"abc").digest()), 3, None, b"abc")
    data = warc.write_record(record, "2020-01-01T00:00:00Z")
    assert warc.read_record(data) == (record, len(data))
    with pytest.raises(ValueError, match="digest"):
        warc.read_record(data.replace(b"abc", b"abd"))


def nearest(points, entries):
    away = ((points[:, None] - entries) ** 2).sum(axis=2)
    return away.argmin(axis=1), away.min(axis=1)


@pytest.mark.parametrize("spread", [3, 1000, 3_000_000])
def test_the_tree_finds_the_first_nearest_entry(spread):
    rng = np.random.default_rng(2)
    entries = rng.integers(-spread, spread, (256, 4))
    entries[100:110] = entries[3]  # equal entries: the first one counts
    points = np.vstack([rng.integers(-2 * spread, 2 * spread, (500, 4)), entries])
    for found, expected in zip(vector_codes.Gnat(entries).nearest(points), nearest(points, entries)):
        assert (found == expected).all()


def test_codes_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(n, v.tolist(), "own") for n, v in enumerate(vectors)]
    odd = [(900, None, "own"), (901, [None] * 8, "own"), (902, [float("nan")] * 8, "own"), (903, [], "own")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, error string")
    whole = np.floor(1024 * vectors.astype(float)).astype(int).reshape(-1, 4, 2)
    books = whole[:16].swapaxes(0, 1).copy()
    for _ in range(3):
        for part in range(4):
            number, _ = nearest(whole[:, part], books[part])
            for entry in set(number):
                books[part, entry] = whole[number == entry, part].sum(axis=0) // (number == entry).sum()
    learned = vector_codes.learn_codebooks(df, entries=16, rounds=3)
    assert (learned == books).all()
    found = [nearest(whole[:, part], books[part]) for part in range(4)]
    got = {r[0]: tuple(r)[1:] for r in vector_codes.encode(df.drop("error"), learned).collect()}
    assert got == {n: ("".join(f"{f[0][n]:02x}" for f in found), sum(f[1][n] for f in found)) for n in range(400)}


def test_codes_of_no_vectors_and_of_uneven_ones(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.encode(none, vector_codes.learn_codebooks(none)).count() == 0
    uneven = spark.createDataFrame([(1, [1.0] * 6)], none.schema)
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.learn_codebooks(uneven)
