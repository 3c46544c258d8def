"""Join documents whose sets of word shingles have a high Jaccard similarity, and group them.

The result is exact. Documents with equal sets are one from the start. A set that is similar to
another one has few shingles that no other set has. Most documents have more of these, which a part of
all shingles already tells, and take no further part.

Two different sets that are similar enough differ in few shingles, so when the shingles of both are dealt into a few more
parts than that, some parts are equal; documents that share such a part are brought together.
How many parts are needed depends on the size of the sets, so sizes form bands, and only
neighbouring bands are compared.

Documents that share a part form a group around the smallest one. Every set has a bitmap of hashed
shingles, and the bits of two bitmaps bound the overlap of their sets from above. Each document is
first checked against the smallest one it may be similar to, which connects most copies. Groups that
are not connected then are compared by bitmaps alone, in tiles by size. Only pairs that pass have
their texts read, and their sorted sets intersected. Connected documents are not compared again, for
only the groups are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.components import components
from evenkeel.llm.hashing import Spans, mix
from evenkeel.llm.idfilter import may_hold
from evenkeel.operators.joins import materialize

#: Words per shingle.
WORDS = 4

#: Two documents link when 100 * intersection >= PERCENT * union.
PERCENT = 85

#: Parts that two similar sets share at least.
SHARED_PARTS = 4

#: Text read together, in bytes.
TOGETHER = 1 << 19

#: Shingles looked up to find documents that may link: so many times the share that similar sets
#: may miss.
LOOKED_UP = 2

#: Keys that one task compares, about, and documents in a block of a tile.
TASK_KEYS = 500_000
BLOCK = 1024

#: Shingles that one task looks up, about.
LOOKUPS = 1 << 20

#: Most bits of a set's bitmap; it has about two for every shingle.
BITS = 1 << 15


def shingle_sets(texts: list[bytes], words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text with fewer words than a shingle
    has one for the whole sequence, a text without words none."""
    joined = b"\n".join(texts).lower()
    data = np.frombuffer(joined + b"\n", np.uint8)
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(np.diff(np.append(True, blank).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    word = Spans(data).hash(begins, ends)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(begins, text_ends)
    first = np.append(0, last[:-1])
    count = max(len(word) - words + 1, 0)
    whole = np.zeros(count, np.uint64)
    for at in range(words):
        whole = mix(whole + word[at : at + count])
    out = []
    for a, b in zip(first.tolist(), last.tolist()):
        if b - a >= words:
            out.append(np.unique(whole[a : b - words + 1]))
        elif b > a:
            value = np.full(1, b - a, np.uint64)
            for at in range(a, b):
                value = mix(value + word[at : at + 1])
            out.append(value)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _bands(most: int, percent: int) -> np.ndarray:
    """First size of every band. Sizes of two similar sets are at most one band apart."""
    firsts = [1]
    while firsts[-1] <= most:
        firsts.append(firsts[-1] * 100 // percent + 1)
    return np.array([*firsts, firsts[-1] * 100 // percent + 1])


def part_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of a set such that two similar sets have one in common.

    For its own band and the next one, the set is dealt into parts by hash range, and parts give
    keys. Similar sets share at least ``SHARED_PARTS`` parts, so fewer than that can be left out:
    the smallest, which say least. The largest shared part is never left out on either side. Where
    so many parts are empty that the shared ones might all be, the smallest shingles are keys as
    well: similar sets have one of these in common.
    """
    size = len(shingles)
    firsts = _bands(size, percent)
    band = int(np.searchsorted(firsts, size, side="right")) - 1
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5BD1E995))))
    out = []
    for level in (band, band + 1):
        largest = int(firsts[level + 1]) - 1
        differ = (100 - percent) * 2 * largest // (100 + percent)
        parts = differ + SHARED_PARTS
        borders = (np.arange(1, parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
        cuts = np.concatenate(([0], np.searchsorted(shingles, borders), [size]))
        sizes = np.diff(cuts)
        least = int(np.partition(sizes, SHARED_PARTS - 1)[SHARED_PARTS - 1])
        filled = np.flatnonzero(sizes >= max(least, 1))
        salt = (np.uint64(level << 32) + filled.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out.append(mix((sums[cuts[filled + 1]] - sums[cuts[filled]]) + salt))
        if not least:
            prefix = size - -(-percent * size // 100) + 1
            out.append(mix(shingles[:prefix] + np.uint64(level)))
    return np.concatenate(out)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and texts, so many together as are worth reading at once."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append((text.as_py() or "").encode("utf-8", "replace"))
            size += len(texts[-1]) + 1
            if size >= TOGETHER:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit for every hashed shingle, in a power of two of bits."""
    count = min(max(64, 1 << (2 * len(shingles)).bit_length()), BITS)
    bits = np.zeros(count, bool)
    bits[(shingles % np.uint64(count)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def folded(bits: bytes, size: int) -> bytes:
    """The bitmap of the same set in fewer bytes."""
    out = np.frombuffer(bits, np.uint8).reshape(-1, size)
    return np.bitwise_or.reduce(out, axis=0).tobytes()


def _measure(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and a fingerprint of every set."""
    for ids, texts in _groups(batches):
        sets = shingle_sets(texts, words)
        # Two sums over differently mixed shingles: 128 bits that do not depend on order.
        marks = [
            mix(s).sum(dtype=np.uint64).tobytes() + mix(~s).sum(dtype=np.uint64).tobytes()
            for s in sets
        ]
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids, pa.int64()),
            "n_shingles": pa.array(list(map(len, sets)), pa.int64()),
            "mark": pa.array(marks, pa.binary()),
        })


def _bitmaps(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and bitmap of every set."""
    for ids, texts in _groups(batches):
        sets = shingle_sets(texts, words)
        yield pa.RecordBatch.from_pydict({
            "node": pa.array(ids, pa.int64()),
            "n_shingles": pa.array(list(map(len, sets)), pa.int64()),
            "bits": pa.array(map(bitmap, sets), pa.binary()),
        })


def may_be_similar(texts: DataFrame, shingles: int, words: int, percent: int) -> DataFrame:
    """``doc_id`` of every document that may be similar to another one, and of few others.

    Similar sets miss at most ``100 - percent`` of a hundred of their shingles in each other. Shingles
    with small hashes are brought together, 32 bits of each, and every document counts those that
    another one has too. It is left out when it misses more than that among these alone.
    """
    share = min(LOOKED_UP * (100 - percent), 100)
    limit = np.uint64((share << 64) // 100 - 1)
    buckets = max(2 * texts.sparkSession.sparkContext.defaultParallelism, shingles * share // 100 // LOOKUPS)
    schema = pa.schema([
        ("bucket", pa.int32()), ("batch", pa.int64()), ("places", pa.binary()), ("values", pa.binary())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per batch of documents, one row with their ids and the shared shingles that each needs, and
        one per bucket with shingles and the places of their documents in the batch."""
        ids, needed, held, size = [], [], [], 0
        batch = TaskContext.get().partitionId() << 32

        def flush() -> pa.RecordBatch:
            values = np.concatenate(held)
            places = np.repeat(np.arange(len(held), dtype=np.uint32), list(map(len, held)))
            bucket = (values % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            values, places = (values // np.uint64(buckets)).astype(np.uint32)[order], places[order]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [
                {"bucket": n, "batch": batch, "places": places[x:y].tobytes(), "values": values[x:y].tobytes()}
                for n, (x, y) in enumerate(zip(cuts, cuts[1:])) if x < y
            ]
            rows.append({"bucket": -1 - batch % buckets, "batch": batch,
                         "places": np.array(ids, np.int64).tobytes(), "values": np.array(needed, np.int64).tobytes()})
            return pa.RecordBatch.from_pylist(rows, schema)

        for some, read in _groups(batches):
            for doc_id, shingles in zip(some, shingle_sets(read, words)):
                if len(shingles):
                    held.append(shingles[: np.searchsorted(shingles, limit, side="right")].copy())
                    ids.append(doc_id)
                    needed.append(len(held[-1]) - len(shingles) * (100 - percent) // 100)
                    size += len(held[-1])
            if size >= LOOKUPS:
                yield flush()
                ids, needed, held, size, batch = [], [], [], 0, batch + 1
        if held:
            yield flush()

    def meet(table: pa.Table) -> pa.Table:
        """The places of shingles that come more than once."""
        if table.column("bucket")[0].as_py() < 0:
            return table.drop_columns("bucket")
        rows = table.column("values").to_pylist()
        values = np.frombuffer(b"".join(rows), np.uint32)
        order = np.argsort(values)
        same = np.diff(values[order]) == 0
        shared = np.zeros(len(values), bool)
        shared[order] = np.append(False, same) | np.append(same, False)
        cuts = np.cumsum([len(row) // 4 for row in rows])[:-1]
        places = [
            np.frombuffer(row.as_py(), np.uint32)[found].tobytes()
            for row, found in zip(table.column("places"), np.split(shared, cuts))
        ]
        return pa.table({"batch": table.column("batch"), "places": pa.array(places, pa.binary()),
                         "values": pa.nulls(len(places), pa.binary())})

    def judge(table: pa.Table) -> pa.Table:
        rows = list(zip(table.column("places").to_pylist(), table.column("values").to_pylist()))
        ids, needed = next((np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)) for x, y in rows if y is not None)
        places = np.frombuffer(b"".join(x for x, y in rows if y is None), np.uint32)
        return pa.table({"doc_id": ids[np.bincount(places, minlength=len(ids)) >= needed]})

    return (
        texts.where("doc_id is not null")
        .mapInArrow(deal, "bucket int, batch bigint, places binary, values binary")
        .groupBy("bucket").applyInArrow(meet, "batch bigint, places binary, values binary")
        .groupBy("batch").applyInArrow(judge, "doc_id bigint")
    )


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of an id under a key and the smallest other one under that key."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    leads = np.repeat(ids[first], np.diff(np.append(np.flatnonzero(first), len(ids))))
    nodes, leads = ids[ids != leads], leads[ids != leads]
    order = np.lexsort((leads, nodes))
    nodes, leads = nodes[order], leads[order]
    new = np.append(True, (nodes[1:] != nodes[:-1]) | (leads[1:] != leads[:-1]))[: len(nodes)]
    return nodes[new], leads[new]


def _leads(texts: DataFrame, shingles: int, words: int, percent: int) -> DataFrame:
    """``node`` and ``lead``: a document, and the smallest one of those it shares a key with, for
    every key. Rows may repeat."""
    buckets = max(2 * texts.sparkSession.sparkContext.defaultParallelism, shingles // TASK_KEYS)
    schema = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys by bucket, one row for many documents."""
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            keys = np.concatenate([k for k, _ in held])
            ids = np.concatenate([i for _, i in held])
            held.clear()
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            keys, ids = keys[order], ids[order]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [
                {"bucket": n, "keys": keys[x:y].tobytes(), "ids": ids[x:y].tobytes()}
                for n, (x, y) in enumerate(zip(cuts, cuts[1:])) if x < y
            ]
            return pa.RecordBatch.from_pylist(rows, schema)

        count = 0
        for ids, texts in _groups(batches):
            for doc_id, shingles in zip(ids, shingle_sets(texts, words)):
                if len(shingles):
                    keys = part_keys(shingles, percent)
                    held.append((keys, np.full(len(keys), doc_id, np.int64)))
                    count += len(keys)
            if count >= TASK_KEYS:
                yield flush()
                count = 0
        if held:
            yield flush()

    def meet(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64)
        nodes, leads = _stars(keys, ids)
        return pa.table({"node": nodes, "lead": leads})

    return (
        texts.mapInArrow(deal, "bucket int, keys binary, ids binary")
        .groupBy("bucket")
        .applyInArrow(meet, "node bigint, lead bigint")
    )


def may_link(left: tuple[int, bytes], right: tuple[int, bytes], percent: int = PERCENT) -> bool:
    """Whether two sets, given by size and bitmap, can be similar enough."""
    short = min(len(left[1]), len(right[1]))
    a, b = (int.from_bytes(folded(bits, short)) for _, bits in (left, right))
    # Bits that only one side has stand for shingles that only that side has.
    most = min(left[0] - (a & ~b).bit_count(), right[0] - (b & ~a).bit_count())
    return (100 + percent) * most >= percent * (left[0] + right[0])


def possible_pairs(
    sizes: np.ndarray, maps: list[bytes], classes: np.ndarray, percent: int = PERCENT
) -> list[tuple[int, int]]:
    """Positions of all pairs that :func:`may_link` lets through, but for those of one class."""
    short = min(map(len, maps))
    order = np.argsort(sizes, kind="stable")
    sizes, classes = sizes[order], classes[order]
    bits = np.frombuffer(b"".join(folded(maps[n], short) for n in order), np.uint64).reshape(len(maps), -1)
    out = []
    for row in range(len(order) - 1):
        stop = int(np.searchsorted(sizes, sizes[row] * 100 // percent, side="right"))
        others = row + 1 + np.flatnonzero(classes[row + 1 : stop] != classes[row])
        if not len(others):
            continue
        missing = np.bitwise_count(bits[row] & ~bits[others]).sum(axis=1, dtype=np.int64)
        beyond = np.bitwise_count(bits[others] & ~bits[row]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[row] - missing, sizes[others] - beyond)
        near = others[(100 + percent) * most >= percent * (sizes[row] + sizes[others])]
        out += [(int(order[row]), int(order[other])) for other in near]
    return out


def _similar(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar, by their texts."""

    @F.arrow_udf("boolean")
    def check(left: pa.Array, right: pa.Array) -> pa.Array:
        out, held, size = [], [], 0

        def judge() -> None:
            sets = shingle_sets([text for pair in held for text in pair], words)
            for a, b in zip(sets[::2], sets[1::2]):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * shared >= percent * (len(a) + len(b) - shared))
            held.clear()

        for pair in zip(left, right):
            held.append([(text.as_py() or "").encode("utf-8", "replace") for text in pair])
            size += sum(map(len, held[-1]))
            if size >= TOGETHER:
                judge()
                size = 0
        if held:
            judge()
        return pa.array(out, pa.bool_())

    named = pairs.select(F.explode(F.array("a", "b")))
    read = texts.where(may_hold(named))
    both = pairs.join(read.toDF("a", "text_a"), "a").join(read.toDF("b", "text_b"), "b")
    return both.where(check("text_a", "text_b")).select("a", "b")


def _links(
    texts: DataFrame, firsts: DataFrame, leads: DataFrame, words: int, percent: int
) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets. Of documents with equal sets only the first
    is compared."""
    around = materialize(leads.join(firsts, "node", "left_semi").distinct())
    known = materialize(
        texts.mapInArrow(lambda rows: _bitmaps(rows, words), "node bigint, n_shingles bigint, bits binary"))

    @F.arrow_udf("boolean")
    def passes(size_a: pa.Array, bits_a: pa.Array, size_b: pa.Array, bits_b: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (size_a, bits_a, size_b, bits_b)))
        return pa.array([may_link((n, a), (m, b), percent) for n, a, m, b in rows], pa.bool_())

    starred = around.join(known, "node").join(known.toDF("lead", "lead_size", "lead_bits"), "lead").where(
        passes("n_shingles", "bits", "lead_size", "lead_bits"))
    nearest = materialize(starred.groupBy(F.col("node").alias("a")).agg(F.min("lead").alias("b")))
    links = materialize(_similar(texts, nearest, words, percent))

    # Groups that these links do not connect, with all their documents.
    grouped = around.unionByName(around.select(F.col("lead").alias("node"), "lead").distinct())
    classed = materialize(grouped.join(components(links), "node", "left").select(
        "node", F.col("lead").alias("group"), F.coalesce("component", "node").alias("class")))
    open_groups = materialize(
        classed.groupBy("group").agg(F.count("*").alias("members"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low <> high").select("group", "members")
    )
    # A large group falls apart into size bands, each with the documents of the band below.
    starts = F.array(*[F.lit(int(n)) for n in _bands(1 << 31, percent)])
    band = F.size(F.filter(starts, lambda n: n <= F.col("n_shingles")))
    bands = F.when(F.col("members") <= BLOCK, F.array(F.lit(0))).otherwise(F.array(band, band + 1))
    banded = materialize(classed.join(open_groups, "group").join(known.drop("bits"), "node").select(
        "node", "class", "group", F.explode(bands).alias("band")
    ).select("node", "class", F.xxhash64("group", "band").alias("group")).distinct())
    counts = materialize(banded.groupBy("group").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members")
    ).where("members > 1"))
    tasks = max(4 * texts.sparkSession.sparkContext.defaultParallelism, banded.count() // (2 * BLOCK))
    blocks = F.col("blocks")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    # A large group is cut into blocks and a tile holds two of them; small groups share tasks.
    tiles = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda n: F.struct(F.least(n, own).alias("x"), F.greatest(n, own).alias("y"))
    )
    task = F.when(blocks == 1, F.pmod("group", F.lit(tasks))).otherwise(F.xxhash64("group", "tile"))
    rows = banded.join(counts, "group").select("node", "class", "group", "blocks", F.explode(tiles).alias("tile"))

    def compare(table: pa.Table) -> pa.Table:
        ids, classes, sizes, groups = (
            table.column(c).to_numpy() for c in ("node", "class", "n_shingles", "group"))
        maps = table.column("bits")
        order = np.argsort(groups, kind="stable")
        cuts = np.flatnonzero(np.diff(groups[order])) + 1
        pairs = set()
        for some in np.split(order, cuts):
            found = possible_pairs(sizes[some], maps.take(pa.array(some)).to_pylist(), classes[some], percent)
            pairs.update((int(ids[some[x]]), int(ids[some[y]])) for x, y in found)
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    possible = rows.select("node", "class", "group", task.alias("task")).join(known, "node").groupBy(
        "task").applyInArrow(compare, "a bigint, b bigint")
    ordered = possible.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return links.unionByName(_similar(texts, materialize(ordered), words, percent))


def similar_groups(
    documents: DataFrame, *, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links between similar documents: those whose sets of shingles of so many ``words`` have a
    Jaccard similarity of ``percent`` or more.

    Words are runs without ASCII white space, A to Z lower-cased. Documents without words, NULL
    texts included, link with nothing. Rows with equal ids are one document for the links; a NULL
    id has a NULL component. Other columns are ignored, an empty table gives no rows.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    measured = materialize(
        texts.mapInArrow(lambda rows: _measure(rows, words), "doc_id bigint, n_shingles bigint, mark binary")
    )
    equal = materialize(
        measured.where("n_shingles > 0 and doc_id is not null")
        .groupBy("mark", "n_shingles")
        .agg(F.min("doc_id").alias("first"))
    )
    shingles = measured.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    firsts = equal.select(F.col("first").alias("node"))
    open_ids = materialize(
        may_be_similar(texts, shingles, words, percent).join(firsts.toDF("doc_id"), "doc_id", "left_semi"))
    open_texts = materialize(texts.where("doc_id is not null").where(may_hold(open_ids)))
    leads = _leads(open_texts, shingles, words, percent)
    groups = components(_links(open_texts, firsts, leads, words, percent))
    named = equal.join(groups, equal["first"] == groups["node"], "left").select(
        "mark", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
    return measured.join(materialize(named), ["mark", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
