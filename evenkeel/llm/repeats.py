"""Remove passages that an earlier document already holds, keeping the first copy.

A byte goes when a run of ``length`` bytes that covers it also starts in a document with a smaller
id. Looking at every run of a large corpus in one place is not possible, so runs are brought
together by an anchor: the position inside the run whose short hash is smallest. Equal runs have
equal anchors, and neighbouring runs mostly share theirs, so one anchor stands for many runs.

Most anchors occur in one document only and are dropped first. Around the others the text itself
is brought together and put into suffix order, where equal runs are neighbours and the smallest
document among them is the earliest match of all (the longest previous factor, cut off at
``length``). Texts are packed into compressed chunks and bucketed once; anchors and spans go to them.

An anchor at the edge of a common passage has other text around it in every document, more than one
task can hold. The runs of such an anchor are dealt by their own hashes instead: a chunk sends each
different run once, with the smallest document that holds it, and gets back the runs that a smaller
document holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.hashing import Spans, mix
from evenkeel.operators.joins import materialize

#: Bytes of a repeated run.
LENGTH = 50

#: Bytes of an anchor.
ANCHOR = 20

#: Text in a chunk, in bytes. A chunk holds whole texts; a longer text is a chunk of its own.
CHUNK = 8 << 20

#: Bytes of one text that are hashed together, less than what _PLACE can tell apart.
SLICE = (1 << 20) - 256
_PLACE = np.uint64((1 << 20) - 1)

#: Text of the corpus per task that compares anchors, and text around shared anchors that is put
#: into suffix order at a time, in bytes.
TASK_BYTES = 16 << 20
SORTED = 1 << 18

#: Places of one anchor whose texts are compared in one task, a few hundred MB at most. Above it,
#: runs are dealt singly, which moves more data.
MANY = 1 << 16

#: A run, told apart by two hashes, and a document that holds it.
_RUN = np.dtype([("key", np.uint64), ("other", np.uint32), ("id", np.int64)])

#: Stands for a missing id: after all others.
NO_ID = (1 << 63) - 1

_CHUNKS = (
    "chunk bigint, ids array<bigint>, sizes array<bigint>, texts binary, carried array<string>"
)
_SPANS = "chunk bigint, docs binary, begins binary, ends binary, runs binary"


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every anchor of a text, and the first and last run that it stands for."""
    parts = []
    for start in range(0, len(data) - LENGTH + 1, SLICE):
        hashes = Spans(data[start : start + SLICE + LENGTH - 1]).every(ANCHOR)
        places = np.arange(len(hashes), dtype=np.uint64)
        least = (hashes & ~_PLACE) | places
        width = 1
        choices = LENGTH - ANCHOR + 1
        while 2 * width <= choices:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < choices:
            least = np.minimum(least[: len(least) - choices + width], least[choices - width :])
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], len(least)) - 1
        parts.append((hashes[(least[first] & _PLACE).astype(np.int64)], first + start, last + start))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed chunks."""
    ids, texts, carried, size = [], [], [], 0

    def chunk() -> pa.RecordBatch:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([0]),
            "ids": pa.array([ids], pa.list_(pa.int64())),
            "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
            "texts": pa.array([packed], pa.binary()),
            "carried": pa.array([carried], pa.list_(pa.string())),
        })

    for batch in batches:
        for doc_id, text, more in zip(*batch.columns):
            carried.append(more.as_py())
            ids.append(NO_ID if doc_id.as_py() is None else doc_id.as_py())
            texts.append((text.as_py() or "").encode("utf-8", "replace"))
            size += len(texts[-1])
            if size >= CHUNK:
                yield chunk()
                ids, texts, carried, size = [], [], [], 0
    if ids:
        yield chunk()


def _unpack(sizes: list[int], packed: bytes) -> list[np.ndarray]:
    """The texts of a chunk, as arrays of bytes."""
    whole = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.split(whole, np.cumsum(sizes)[:-1])


def _short(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every hash, and 48 of its other bits. Two hashes that only agree in these make
    their texts be compared for nothing, no more."""
    count = np.uint64(buckets)
    return (hashes % count).astype(np.int64), (hashes // count) & np.uint64((1 << 48) - 1)


def _six(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _whole(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted ``chosen`` ones."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def _runs(text: np.ndarray, doc_id: int, chosen: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of a text that ``chosen(hashes, start)`` picks, and the runs."""
    starts, runs = [np.zeros(0, np.int64)], [np.zeros(0, _RUN)]
    for start in range(0, len(text) - LENGTH + 1, SLICE):
        data = text[start : start + SLICE + LENGTH - 1]
        hashes = Spans(data).every(LENGTH)
        at = np.flatnonzero(chosen(hashes, start))
        words = np.zeros((len(at), -(-LENGTH // 8) * 8), np.uint8)
        words[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
        found = np.zeros(len(at), _RUN)
        other = np.zeros(len(at), np.uint64)
        for word in words.view(np.uint64).T:
            other = mix(other ^ word)
        found["key"], found["other"], found["id"] = hashes[at], other >> np.uint64(32), doc_id
        starts.append(at + start)
        runs.append(found)
    return np.concatenate(starts), np.concatenate(runs)


def _ordered(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of runs by their hashes, then document, and where each different run begins in it."""
    order = np.lexsort((runs["id"], runs["other"], runs["key"]))
    key, other = runs["key"][order], runs["other"][order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (other[1:] != other[:-1])
    return order, np.flatnonzero(fresh)


def _earliest(runs: np.ndarray) -> np.ndarray:
    """For each run, the smallest document among those given that holds it."""
    order, first = _ordered(runs)
    out = np.zeros(len(runs), np.int64)
    out[order] = np.repeat(runs["id"][order[first]], np.diff(np.append(first, len(runs))))
    return out


def _shared_anchors(chunks: DataFrame, buckets: int, many: int) -> DataFrame:
    """Per chunk and bucket, the anchors that more than one document of the corpus holds: those in
    up to about ``many`` places, and the others."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                for text in _unpack(row["sizes"], row["texts"]):
                    values, times = np.unique(anchors(text)[0], return_counts=True)
                    found.append(np.repeat(values, np.where(times < 8, 1, times)))
                values, times = np.unique(np.concatenate(found), return_counts=True)
                # Twice or more when two documents here have it: then it is shared, whatever others
                # hold. Each further copy stands for twice as many places.
                bucket, short = _short(np.repeat(values, np.frexp(times)[1]), buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                filled = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([row["chunk"]] * len(filled), pa.int64()),
                    "bucket": pa.array(filled, pa.int32()),
                    "anchors": pa.array(
                        [_six(short[order[cuts[n] : cuts[n + 1]]]) for n in filled], pa.binary()
                    ),
                })

    def meet(table: pa.Table) -> pa.Table:
        held = [_whole(x) for x in table.column("anchors").to_pylist()]
        values = np.sort(np.concatenate(held))
        shared = np.unique(values[1:][values[1:] == values[:-1]])
        held = [np.unique(v[_among(v, shared)], return_counts=True) for v in held]
        places = np.zeros(len(shared), np.int64)
        for values, copies in held:
            places[np.searchsorted(shared, values)] += 1 << copies
        often = [_among(values, shared[places > many]) for values, _ in held]
        return pa.table({
            "chunk": table.column("chunk"), "bucket": table.column("bucket"),
            "anchors": pa.array([_six(v[~o]) for (v, _), o in zip(held, often)], pa.binary()),
            "often": pa.array([_six(v[o]) for (v, _), o in zip(held, often)], pa.binary()),
        })

    schema = "chunk bigint, bucket int, anchors binary"
    return chunks.drop("carried").mapInArrow(deal, schema).groupBy("bucket").applyInArrow(
        meet, schema + ", often binary"
    )


def _earlier_runs(rows: list[dict]) -> pa.Table:
    """The runs of each chunk that a smaller document holds, with the smallest one."""
    sizes = [len(r["keys"]) // 8 for r in rows]
    runs = np.zeros(sum(sizes), _RUN)
    runs["key"] = np.frombuffer(b"".join([r["keys"] for r in rows]), np.uint64)
    runs["other"] = np.frombuffer(b"".join([r["docs"] for r in rows]), np.uint32)
    unpack = zstandard.ZstdDecompressor()
    runs["id"] = np.concatenate([
        np.cumsum(np.frombuffer(unpack.decompress(r["ids"]), np.int64)) for r in rows
    ])
    earliest = _earliest(runs)
    late = runs["id"] > earliest
    runs["id"] = earliest
    ends = np.cumsum(sizes)[:-1]
    none = [b""] * len(rows)
    return pa.table({
        "chunk": [r["chunk"] for r in rows], "docs": none, "begins": none, "ends": none,
        "runs": [x[k].tobytes() for x, k in zip(np.split(runs, ends), np.split(late, ends))],
    })


def _values(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    """The numbers that every row holds in a binary column, without a copy of them."""
    return [np.frombuffer(x.as_buffer(), kind) for x in table.column(column)]


def _earlier_spans(table: pa.Table, buckets: int) -> pa.Table:
    """Spans of the texts around shared anchors that an earlier document holds as well."""
    bucket, chunks = table.column("bucket")[0].as_py(), table.column("chunk")
    if bucket >= buckets:
        return _earlier_runs(table.to_pylist())
    if bucket < 0:  # found inside a chunk already
        begins = [x.astype(np.int64) for x in _values(table, "begins", np.uint32)]
        ends = [b + n for b, n in zip(begins, _values(table, "sizes", np.uint32))]
        return pa.table({
            "chunk": chunks,
            "docs": [x.astype(np.int64).tobytes() for x in _values(table, "docs", np.int32)],
            "begins": [x.tobytes() for x in begins], "ends": [x.tobytes() for x in ends],
            "runs": [b""] * len(chunks),
        })
    columns = {
        name: np.concatenate(_values(table, name, kind))
        for name, kind in (("keys", np.uint64), ("ids", np.int64), ("docs", np.int32),
                           ("begins", np.uint32), ("sizes", np.uint8))
    }
    owner = np.repeat(
        np.arange(len(chunks), dtype=np.int32), [len(x) for x in _values(table, "keys", np.uint64)]
    )
    sizes = columns["sizes"].astype(np.int64)
    data, at = np.empty(sizes.sum(), np.uint8), 0
    for packed in table.column("texts"):  # one at a time, so that they are held only once
        text = zstandard.ZstdDecompressor().decompress(packed.as_buffer())
        data[at : at + len(text)] = np.frombuffer(text, np.uint8)
        at += len(text)
    offsets = np.cumsum(sizes) - sizes
    order = np.argsort(columns["keys"], kind="stable")
    keys = columns["keys"][order]
    # Equal anchors stay in one part, and a part has about SORTED bytes.
    part = np.cumsum(sizes[order]) // SORTED
    part = part[np.searchsorted(keys, keys)]
    found = []
    for chosen in np.split(order, np.flatnonzero(np.diff(part)) + 1):
        found.append(_removed(
            data, offsets[chosen], sizes[chosen], columns["ids"][chosen], chosen
        ))
    which, begins, ends = (np.concatenate(x) for x in zip(*found))
    shift = columns["begins"][which].astype(np.int64)
    begins, ends = begins + shift, ends + shift
    order = np.argsort(owner[which], kind="stable")
    cuts = np.searchsorted(owner[which][order], np.arange(len(chunks) + 1))
    parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
    return pa.table({
        "chunk": chunks,
        "docs": pa.array([columns["docs"][which[p]].astype(np.int64).tobytes() for p in parts], pa.binary()),
        "begins": pa.array([begins[p].tobytes() for p in parts], pa.binary()),
        "ends": pa.array([ends[p].tobytes() for p in parts], pa.binary()),
        "runs": [b""] * len(chunks),
    })


def _removed(
    data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, ids: np.ndarray, names: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put all runs of some texts into suffix order and return, per text, the spans covered by
    runs with an earlier match."""
    local = np.cumsum(sizes) - sizes
    text = data[np.arange(sizes.sum()) - np.repeat(local - offsets, sizes)]
    words = np.lib.stride_tricks.sliding_window_view(text, 8)  # eight bytes from every position
    runs = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(sizes)), runs)
    starts = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs - local, runs)
    columns = [
        words[starts + at].view(">u8").ravel().astype(np.uint64)  # in the order of bytes
        for at in [*range(0, LENGTH - 7, 8), LENGTH - 8]
    ]
    order = np.lexsort(columns[::-1])
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= column[order[1:]] != column[order[:-1]]
    first = np.flatnonzero(fresh)
    earliest = np.minimum.reduceat(ids[owner[order]], first)
    late = np.zeros(len(order), bool)
    late[order] = ids[owner[order]] > earliest[np.cumsum(fresh) - 1]
    # Neighbouring late runs of one text make one span.
    at = np.flatnonzero(late)
    split = np.flatnonzero((np.diff(at) > 1) | (np.diff(owner[at]) > 0)) + 1
    begin = at[np.append(0, split)[: len(at)]] if len(at) else at
    end = at[np.append(split - 1, len(at) - 1)] if len(at) else at
    inside = local[owner]
    return (
        names[owner[begin]], (starts - inside)[begin], (starts - inside)[end] + LENGTH
    )


def _joined(
    docs: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in the order of documents and places, with those that overlap or touch made one."""
    fresh = np.ones(len(docs), bool)
    fresh[1:] = (docs[1:] != docs[:-1]) | (begins[1:] > ends[:-1])
    first = np.flatnonzero(fresh)
    return docs[first], begins[first], ends[np.append(first[1:], len(docs)) - 1]


def _contexts(held: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """The text around every shared anchor of a chunk, by bucket. Of equal texts only those of
    the smallest document go on; the others are repeats of it, and their spans are known here.
    Runs of anchors in too many places follow in buckets of their own, numbered from ``buckets``."""
    chunk = held.column("chunk")[0].as_py()
    ids = np.array(held.column("ids")[0].as_py())
    texts = _unpack(held.column("sizes")[0].as_py(), held.column("texts")[0].as_py())
    known = {
        bucket: (_whole(values), _whole(often)) for bucket, values, often in
        zip(*(shared.column(c).to_pylist() for c in ("bucket", "anchors", "often")))
    }
    keys = [anchors(t) for t in texts]
    docs = np.repeat(np.arange(len(texts)), [len(k[0]) for k in keys])
    keys, begins, ends = (np.concatenate(x) for x in zip(*keys))
    ends = ends + LENGTH
    bucket, short = _short(keys, buckets)
    single = np.zeros(len(keys), bool)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    pack = zstandard.ZstdCompressor(level=3)
    out, late = [], np.zeros(len(keys), bool)
    for number, (values, often) in sorted(known.items()):  # equal texts have the same bucket
        rows = order[cuts[number] : cuts[number + 1]]
        single[rows] = _among(short[rows], often)
        rows = rows[_among(short[rows], values)]
        around = [texts[d][b:e].tobytes() for d, b, e in
                  zip(docs[rows].tolist(), begins[rows].tolist(), ends[rows].tolist())]
        first: dict[bytes, int] = {}
        for doc_id, text in zip(ids[docs[rows]].tolist(), around):
            if doc_id < first.get(text, NO_ID + 1):
                first[text] = doc_id
        early = np.array([first[t] for t in around], np.int64) == ids[docs[rows]]
        late[rows[~early]] = True
        at = rows[early]
        if len(at):
            out.append({
                "bucket": number, "chunk": chunk, "keys": keys[at].tobytes(),
                "ids": ids[docs[at]].tobytes(), "docs": docs[at].astype(np.int32).tobytes(),
                "begins": begins[at].astype(np.uint32).tobytes(),
                "sizes": (ends[at] - begins[at]).astype(np.uint8).tobytes(),
                "texts": pack.compress(b"".join([around[i] for i in np.flatnonzero(early)])),
            })
    if late.any():
        of, start, stop = _joined(docs[late], begins[late], ends[late])
        out.append({
            "bucket": -1 - int(ids[0] % buckets), "chunk": chunk,
            "docs": of.astype(np.int32).tobytes(), "begins": start.astype(np.uint32).tobytes(),
            "sizes": (stop - start).astype(np.uint32).tobytes(),
        })
    if single.any():
        runs = _single_runs(texts, ids, docs[single], begins[single], ends[single] - LENGTH + 1)
        number = (runs["key"] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((runs["id"], number))
        for part in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
            steps = np.diff(runs["id"][part], prepend=0)  # small numbers, which pack well
            out.append({
                "bucket": buckets + int(number[part[0]]), "chunk": chunk,
                "keys": runs["key"][part].tobytes(), "docs": runs["other"][part].tobytes(),
                "ids": pack.compress(steps.tobytes()),
            })
    return pa.Table.from_pylist(out, pa.schema([
        ("bucket", pa.int32()), ("chunk", pa.int64()),
        *[(c, pa.binary()) for c in ("keys", "ids", "docs", "begins", "sizes", "texts")],
    ]))


def _single_runs(
    texts: list[np.ndarray], ids: np.ndarray, docs: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Each different run that starts from ``begins`` to before ``ends`` in ``docs``, with the
    smallest document that holds it and, if there are more, once again with the largest."""
    found = []
    cuts = np.searchsorted(docs, np.arange(len(texts) + 1))
    for doc in np.unique(docs).tolist():
        own = slice(cuts[doc], cuts[doc + 1])
        change = np.zeros(len(texts[doc]) + 1, np.int8)
        change[begins[own]] += 1
        change[ends[own]] -= 1
        wanted = np.cumsum(change, dtype=np.int8) > 0
        found.append(_runs(texts[doc], ids[doc], lambda h, start: wanted[start : start + len(h)])[1])
    runs = np.concatenate(found)
    order, first = _ordered(runs)
    last = np.append(first[1:], len(runs)) - 1
    more = runs["id"][order[last]] > runs["id"][order[first]]
    return runs[order[np.append(first, last[more])]]


def _late_runs(
    texts: list[np.ndarray], ids: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every run of a chunk that is ``known`` from a smaller document."""
    keys = np.unique(known["key"])
    docs, starts, runs = [], [], [known]
    for doc, text in enumerate(texts):
        at, found = _runs(text, ids[doc], lambda hashes, start: _among(hashes, keys))
        docs.append(np.full(len(at), doc))
        starts.append(at)
        runs.append(found)
    runs = np.concatenate(runs)
    late = (runs["id"] > _earliest(runs))[len(known) :]
    return np.concatenate(docs)[late], np.concatenate(starts)[late]


def _cut(held: pa.Table, spans: pa.Table) -> pa.Table:
    """The texts of a chunk without their spans."""
    docs, begins, ends = (
        np.frombuffer(b"".join(spans.column(c).to_pylist()), np.int64)
        for c in ("docs", "begins", "ends")
    )
    texts = _unpack(held.column("sizes")[0].as_py(), held.column("texts")[0].as_py())
    runs = np.frombuffer(b"".join(spans.column("runs").to_pylist()), _RUN)
    if len(runs):
        late, starts = _late_runs(texts, held.column("ids")[0].values.to_numpy(), runs)
        docs, begins = np.append(docs, late), np.append(begins, starts)
        ends = np.append(ends, starts + LENGTH)
    order = np.argsort(docs, kind="stable")
    cuts = np.searchsorted(docs[order], np.arange(len(texts) + 1))
    removed, count, kept = [], [], []
    for text, a, b in zip(texts, cuts, cuts[1:]):
        if a < b:
            change = np.zeros(len(text) + 1, np.int32)
            np.add.at(change, begins[order[a:b]], 1)
            np.add.at(change, ends[order[a:b]], -1)
            gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            count.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            text = text[~gone]
        else:
            removed.append(0)
            count.append(0)
        kept.append(text.tobytes())
    return pa.table({
        "doc_id": held.column("ids")[0].values,
        "n_bytes": pa.array(map(len, texts), pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "n_spans": pa.array(count, pa.int64()),
        "kept": pa.array(kept, pa.binary()),
        "carried": held.column("carried")[0].values,
    })


def remove_repeats(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    carry: Column | None = None, many: int = MANY,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept``,
    the remaining bytes, and ``carried``, the text of ``carry`` as it was.

    Texts are UTF-8 bytes, a NULL text is empty; what is left may begin or end inside a
    character. Rows with equal ids do not remove each other's text; rows without an id count as
    the last ones. Other columns are ignored, an empty table gives no rows. The result does not
    depend on ``many``, the places of one anchor that are compared in one task.
    """
    more = F.lit(None) if carry is None else carry
    texts = documents.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
        more.cast("string").alias("carried"),
    )
    packed = texts.mapInArrow(_pack, _CHUNKS)
    chunks = materialize(packed.withColumn("chunk", F.monotonically_increasing_id()), by="chunk")
    size = chunks.agg(
        F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)), F.lit(0))
    ).first()[0]
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    buckets = max(2 * parallelism, math.ceil(size / TASK_BYTES))
    shared = _shared_anchors(chunks, buckets, many).withColumnRenamed("chunk", "of_chunk")
    around = chunks.drop("carried").groupBy("chunk").cogroup(shared.groupBy("of_chunk")).applyInArrow(
        lambda held, found: _contexts(held, found, buckets),
        "bucket int, chunk bigint, keys binary, ids binary, docs binary, begins binary, "
        "sizes binary, texts binary",
    )
    spans = around.groupBy("bucket").applyInArrow(
        lambda table: _earlier_spans(table, buckets), _SPANS
    )
    cut = chunks.groupBy("chunk").cogroup(
        spans.withColumnRenamed("chunk", "of_chunk").groupBy("of_chunk")
    ).applyInArrow(
        _cut,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, "
        "carried string"
    )
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
