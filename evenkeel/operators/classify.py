"""Image classification of stored objects, from scores to labelled captions.

Plan at scale: objects are scored where their bytes are read, and only the top-k
``(rank, class_id, score)`` of each object leaves that task - the bytes are never shuffled or
broadcast. Labels come from a class table of fixed size, validated before any scoring and looked up
as a map, without a join. Each event then meets the predictions of the object its URL names.

Two scorers are provided: :func:`stand_in_scores`, a deterministic function of the bytes written
as Spark expressions (for pipelines and tests without a model), and :func:`classify_objects`,
which runs a caller's model in Python workers through Arrow batches, loading it once per worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.text import is_blank, strip_chars, strip_whitespace
from evenkeel.operators.cloudevents import (
    is_supported_type,
    normalize_cloudevents,
    object_location,
    with_object_urls,
)
from evenkeel.functions.workers import PerWorker
from evenkeel.operators.fetch import Fetcher, fetch_urls
from evenkeel.operators.joins import materialize

#: Number of classes the model scores (class ids 0 to 1000).
CLASSES = 1001
TOP_K = 5

#: Objects whose scores a worker holds before it passes them on.
HELD_SCORES = 256
THRESHOLD = 0.0

#: A label map line: uid ``n<digits>``, white space, then the label (spaces allowed inside).
LABEL_LINE = r"(?U)(n[0-9]+)\s+([ \S]+)"

#: A class map line that starts an entry's class id.
CLASS_LINE_PREFIX = "  target_class:"

#: Caption templates: the first slot takes article and noun, the second the percentage.
CAPTION_TEMPLATES = (
    "I see %s here, about %d%% sure.",
    "Looks like %s to me (%d%% confidence).",
    "On this picture: %s. Score: %d%%.",
    "Spotted: %s, with %d%% confidence.",
    "My best guess is %s, at %d%%.",
)

#: Outcome of an event and the status code it answers with.
OUTCOME_STATUS = (
    ("malformed", 500),
    ("unsupported_type", None),
    ("fetch_failed", 503),
    ("inference_failed", 500),
    ("no_confident_prediction", 503),
    ("ok", 200),
)


#: Returns a model: a function from an object's bytes to one score per class.
LoadModel = Callable[[], Callable[[bytes], np.ndarray]]


class LabelError(ValueError):
    """The label files are inconsistent; raised before any scoring."""


# --- label files ----------------------------------------------------------------------------


def read_label_map(lines: DataFrame) -> DataFrame:
    """``uid, label`` from numbered label map lines; a repeated uid keeps its last label.

    Blank lines are skipped; any other line without a match fails the job, naming its number.
    """
    text = F.col("line")
    nonblank = lines.filter(~is_blank(text))
    bad = nonblank.filter(~text.rlike(LABEL_LINE)).select("line_no").orderBy("line_no")
    bad_lines = [r["line_no"] for r in bad.collect()]
    if bad_lines:
        raise LabelError(f"label map lines without a uid and label: {bad_lines}")
    return (
        nonblank.select(
            "line_no",
            F.regexp_extract(text, LABEL_LINE, 1).alias("uid"),
            F.regexp_extract(text, LABEL_LINE, 2).alias("label"),
        )
        .groupBy("uid")
        .agg(F.max_by("label", "line_no").alias("label"))
    )


def _after_first_colon(text: Column) -> Column:
    return F.get(F.split(text, ": ", 2), 1)


def read_class_map(lines: DataFrame) -> DataFrame:
    """``class_id, uid`` from numbered class map lines; a repeated id keeps its last entry.

    A ``  target_class: <int>`` line gives the class id and the next line its quoted uid. Lines
    are numbered consecutively, so the next line is found by an equi-join on ``line_no + 1``. A
    class id that is not an integer fails the job, naming the line.
    """
    targets = lines.filter(F.col("line").startswith(CLASS_LINE_PREFIX)).select(
        "line_no",
        strip_whitespace(_after_first_colon(F.col("line"))).alias("_id_text"),
    ).withColumn("class_id", F.col("_id_text").try_cast("int"))
    bad = targets.filter(
        F.col("class_id").isNull() | ~F.col("_id_text").rlike(r"^[+-]?[0-9]+$")
    ).select("line_no").orderBy("line_no")
    bad_lines = [r["line_no"] for r in bad.collect()]
    if bad_lines:
        raise LabelError(f"class map lines without an integer class id: {bad_lines}")
    following = lines.select(
        (F.col("line_no") - 1).alias("line_no"),
        strip_chars(_after_first_colon(F.col("line")), '" \n').alias("uid"),
    )
    return (
        targets.join(following, "line_no", "left")
        .groupBy("class_id")
        .agg(F.max_by("uid", "line_no").alias("uid"))
    )


def compose_labels(
    class_map: DataFrame, label_map: DataFrame, *, path: str | None = None
) -> DataFrame:
    """``class_id, uid, label``: each class's uid and that uid's label.

    Fails before any scoring, naming the uids, when a class uid has no label; nothing is
    written then. Otherwise the table is written once - to ``path`` when given, else to the
    shared checkpoint folder - and read back, so every later use reads the same rows.
    """
    named = label_map.filter(F.col("label").isNotNull())
    missing = class_map.join(named, "uid", "left_anti").select("uid").distinct()
    uids = sorted([r["uid"] for r in missing.collect()], key=str)
    if uids:
        raise LabelError(f"class uids without a label: {uids}")
    composed = class_map.join(named, "uid").select("class_id", "uid", "label")
    if path is None:
        return materialize(composed)
    composed.write.mode("overwrite").parquet(path)
    return composed.sparkSession.read.parquet(path)


# --- scores ---------------------------------------------------------------------------------


def stand_in_scores(content: Column, classes: int = CLASSES) -> Column:
    """Deterministic stand-in for model scores, computed from the bytes.

    For content of n >= 1 bytes, with ``m`` the byte at ``16 mod n`` and ``b_c`` the byte at
    ``(c + 17) mod n``, class ``c`` scores ``b_c * m / 65025`` as a FLOAT. Empty content gives
    NULL.
    """
    n = F.octet_length(content)
    hexed = F.hex(content)

    def byte_at(pos: Column) -> Column:
        return F.conv(F.substring(hexed, pos * 2 + 1, 2), 16, 10).cast("int")

    m = byte_at(F.pmod(F.lit(16), n))
    return F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(0), F.lit(classes - 1)),
            lambda c: (byte_at(F.pmod(c + 17, n)) * m / F.lit(65025.0)).cast("float"),
        ),
    )


def top_k(scores: Column, k: int = TOP_K) -> Column:
    """The ``k`` best ``(rank, class_id, score)`` of a score array, best first; equal scores are
    ordered by class id, highest first."""
    if k < 1:
        raise ValueError("k must be at least 1")
    pairs = F.transform(scores, lambda s, i: F.struct(s.alias("score"), i.alias("class_id")))
    best = F.slice(F.sort_array(pairs, asc=False), 1, k)
    return F.transform(
        best,
        lambda x, i: F.struct(
            (i + 1).alias("rank"), x["class_id"].alias("class_id"), x["score"].alias("score")
        ),
    )


_CLASS_IDS = np.arange(CLASSES)


def _stand_in_vector(content: bytes) -> np.ndarray:
    """The stand-in scores of one object (non-empty content) with NumPy."""
    b = np.frombuffer(content, dtype=np.uint8)
    n = len(b)
    return (b[(_CLASS_IDS + 17) % n].astype(np.int64) * int(b[16 % n]) / 65025.0).astype(
        np.float32
    )


def _byte_scores(contents: pd.Series) -> pd.Series:
    return pd.Series(
        [None if c is None or len(c) == 0 else _stand_in_vector(c) for c in contents]
    )


def stand_in_scores_batched(content: Column) -> Column:
    """:func:`stand_in_scores` as an Arrow-batched function of the bytes (NumPy indexing per
    object instead of one expression per class), the form used on large object tables."""
    return F.pandas_udf(_byte_scores, "array<float>")(content)


def best_classes(scores: np.ndarray, k: int) -> list[dict[str, object]]:
    """What :func:`top_k` gives, in a Python worker."""
    # best first: score descending, then class id descending
    order = np.lexsort((np.arange(len(scores)), scores))[::-1][:k]
    return [
        {"rank": r + 1, "class_id": int(c), "score": float(scores[c])} for r, c in enumerate(order)
    ]


def _byte_top_k(k: int):
    def top(contents: pd.Series) -> pd.Series:
        return pd.Series([
            None if content is None or len(content) == 0 else best_classes(_stand_in_vector(content), k)
            for content in contents
        ])

    return top


def stand_in_top_k_batched(content: Column, k: int = TOP_K) -> Column:
    """The top-k ``(rank, class_id, score)`` of the stand-in scores, computed next to the bytes
    in one Arrow-batched step: only k entries per object come back to the JVM."""
    return F.pandas_udf(
        _byte_top_k(k), "array<struct<rank:int,class_id:int,score:float>>"
    )(content)


def event_locations(events: DataFrame) -> DataFrame:
    """Distinct object locations named by storage events."""
    return (
        with_object_urls(normalize_cloudevents(events))
        .select(object_location().alias("location"))
        .filter(F.col("location").isNotNull())
        .distinct()
    )


def referenced_objects(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects named by ``events``. Their distinct locations are written first: while they are
    small enough to broadcast, object bytes are filtered where they are read."""
    return objects.join(materialize(event_locations(events)), "location", "left_semi")


def fetched_objects(events: DataFrame, make_fetcher: Callable[[], Fetcher]) -> DataFrame:
    """``location, content`` of the objects named by ``events``, from a caller's fetcher; an
    object that cannot be fetched is left out."""
    named = (
        with_object_urls(normalize_cloudevents(events))
        .select("url", object_location().alias("location"))
        .filter(F.col("location").isNotNull())
        .groupBy("location").agg(F.min("url").alias("url"))
    )
    fetched = fetch_urls(named, make_fetcher).filter(F.col("error").isNull())
    return fetched.join(named, "url").select("location", "content")


def object_predictions(
    objects: DataFrame, k: int = TOP_K, load_model: LoadModel | None = None
) -> DataFrame:
    """``location, size_bytes, top`` of each object, scored by the caller's model (see
    :func:`classify_objects`), or with stand-in scores when there is none.

    Scoring happens in the task that read the bytes; ``content`` is dropped right after, so
    only k ``(rank, class_id, score)`` per object move on.
    """
    if load_model is not None:
        return scored_object_predictions(classify_objects(objects, load_model), k)
    return objects.select(
        "location",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        stand_in_top_k_batched(F.col("content"), k).alias("top"),
    )


def scored_object_predictions(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """``location, size_bytes, top`` from model output of :func:`classify_objects`; a failed
    object has NULL ``top``."""
    return scored.select(
        "location", "size_bytes", F.when(F.col("error").isNull(), top_k(F.col("scores"), k)).alias("top")
    )




def byte_model() -> Callable[[bytes], np.ndarray]:
    """Model loader of the stand-in scores, with NumPy: same values as :func:`stand_in_scores`."""

    def score(content: bytes) -> np.ndarray:
        if len(content) == 0:
            raise ValueError("empty content")
        return _stand_in_vector(content)

    return score


def score_in_parts(
    batches: Iterator[pa.RecordBatch], model: Callable[[bytes], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Location, size, scores and error of each object (location, content), in batches of at most
    ``HELD_SCORES``."""
    for part in (b.slice(at, HELD_SCORES) for b in batches for at in range(0, b.num_rows, HELD_SCORES)):
        sizes, scores, errors = [], [], []
        for value in part.column(1):
            content = value.as_py()
            sizes.append(len(content))
            try:
                scores.append(np.asarray(model(content), dtype=np.float32))
                errors.append(None)
            except Exception as exc:  # a bad object fails only its own row
                scores.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        yield pa.RecordBatch.from_pydict({
            "location": part.column(0),
            "size_bytes": pa.array(sizes, pa.int64()),
            "scores": pa.array(scores, pa.list_(pa.float32()), from_pandas=True),
            "error": pa.array(errors, pa.string()),
        })


def classify_objects(objects: DataFrame, load_model: LoadModel) -> DataFrame:
    """Score each object's bytes with a caller's model: ``location, size_bytes, scores, error``.

    ``load_model()`` returns a function from bytes to one score per class. It runs once per
    Python worker (worker processes are reused across tasks), never per row. A row whose
    scoring raises gets NULL scores and the error text; other rows are unaffected. A worker passes
    scores on whenever it holds those of ``HELD_SCORES`` objects. Filter the
    objects before calling this: filters do not pass through the Python step.
    """

    held = PerWorker(load_model)
    return objects.select("location", "content").mapInArrow(
        lambda batches: score_in_parts(batches, held.get()),
        "location string, size_bytes bigint, scores array<float>, error string",
    )


# --- labels on predictions ------------------------------------------------------------------


_LABELLED = "array<struct<rank:int,class_id:int,score:float,label:string>>"


def with_labels(predictions: DataFrame, tops: Sequence[str], labels: DataFrame) -> DataFrame:
    """``predictions`` with a ``label`` on every class in the columns ``tops``: NULL for a class
    without one. A column is empty for an object that has no scores.

    The label table has one row per class the model knows. It is read once, as a map that every
    task looks classes up in, so objects are neither joined nor regrouped.
    """
    names = labels.agg(F.map_from_entries(F.collect_list(F.struct("class_id", "label")))).scalar()

    def named(top: str) -> Column:
        return F.coalesce(F.transform(top, lambda x: F.struct(
            x["rank"].alias("rank"), x["class_id"].alias("class_id"), x["score"].alias("score"),
            F.try_element_at("_names", x["class_id"]).alias("label"),
        )), F.array().cast(_LABELLED))

    return predictions.withColumn("_names", names).withColumns({t: named(t) for t in tops}).drop("_names")


def lacks_label(top: Column) -> Column:
    """True when one of the top classes has no label."""
    return F.exists(top, lambda x: x["label"].isNull())


def label_object_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Name the top-k classes of each object: ``location, size_bytes, top, unlabeled``, where
    ``unlabeled`` is true when any top class lacks a label (see :func:`with_labels`)."""
    return with_labels(predictions, ["top"], labels).select(
        "location", "size_bytes", "top", lacks_label(F.col("top")).alias("unlabeled")
    )


def is_confident(threshold: float) -> Callable[[Column], Column]:
    """The test of a top class: its score is a number strictly above ``threshold``."""
    t = F.lit(threshold).cast("float")
    return lambda x: (x["score"] > t) & ~F.isnan(x["score"])


# --- events ---------------------------------------------------------------------------------


def event_predictions(
    events: DataFrame,
    labelled_objects: DataFrame,
    *,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Every storage event with its URL, object, labelled top-k and best confident prediction.

    One row per event. Columns: ``message_id, event_type, url, location, error`` (malformed
    event), ``supported``, ``fetched``, ``size_bytes``, ``top``, ``unlabeled``, ``best``.
    """
    normalized = with_object_urls(normalize_cloudevents(events))
    resolved = normalized.select(
        "message_id",
        "event_type",
        "url",
        F.coalesce("error", "url_error").alias("error"),
        F.coalesce(is_supported_type(), F.lit(False)).alias("supported"),
        object_location().alias("location"),
    )
    objects = labelled_objects.select(
        F.col("location").alias("_o_location"), "size_bytes", "top", "unlabeled",
        F.lit(True).alias("_o_hit"),
    )
    joined = resolved.join(objects, resolved["location"] == objects["_o_location"], "left")
    best = F.get(F.filter(F.col("top"), is_confident(threshold)), 0)
    return joined.select(
        "message_id", "event_type", "url", "location", "error", "supported",
        F.coalesce(F.col("_o_hit"), F.lit(False)).alias("fetched"),
        "size_bytes", "top", "unlabeled",
        F.when(~F.col("unlabeled"), best).alias("best"),
    )


def fetch_objects(urls: DataFrame, objects: DataFrame) -> DataFrame:
    """Attach to each resolved URL (``message_id, url``) the stored object its location names.

    Only the location and the content length leave the object scan; ``size_bytes`` is NULL and
    ``error`` is ``fetch_failed`` when no object has that location. Content itself is scored
    where it is read (:func:`object_predictions`), never shipped with the events.
    """
    located = urls.select("message_id", "url", object_location().alias("location"))
    sizes = objects.select(
        F.col("location").alias("_o_location"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.lit(True).alias("_o_hit"),
    )
    joined = located.join(sizes, located["location"] == sizes["_o_location"], "left")
    return joined.select(
        "message_id", "url", "location", "size_bytes",
        F.when(F.col("_o_hit").isNull(), F.lit("fetch_failed")).alias("error"),
    )


def _fetched(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("error").isNull() & F.col("supported") & F.col("fetched"))


def top_k_predictions(predictions: DataFrame) -> DataFrame:
    """``message_id, rank, class_id, score`` of the top-k classes of each fetched object."""
    return _fetched(predictions).select("message_id", F.inline("top")).select(
        "message_id", "rank", "class_id", "score"
    )


def label_predictions(predictions: DataFrame) -> DataFrame:
    """Top-k rows with labels; ``inference_failed`` on every row of an event when any of its
    top classes has no label."""
    return _fetched(predictions).select(
        "message_id",
        F.inline("top"),
        F.when(F.col("unlabeled"), F.lit("inference_failed")).alias("error"),
    ).select("message_id", "rank", "class_id", "score", "label", "error")


def confident_predictions(predictions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Labelled top-k rows of events without error, scoring strictly above the threshold."""
    keep = is_confident(threshold)
    return (
        _fetched(predictions)
        .filter(~F.col("unlabeled"))
        .select("message_id", F.inline(F.filter("top", keep)))
        .select("message_id", "rank", "class_id", "score", "label")
    )


def best_prediction(predictions: DataFrame) -> DataFrame:
    """The best confident prediction of each event that has one."""
    return (
        _fetched(predictions)
        .filter(F.col("best").isNotNull())
        .select("message_id", "best.class_id", "best.label", "best.score")
    )


def caption_columns(label: Column, score: Column, key: Column) -> dict[str, Column]:
    """Noun, article, percentage and caption of a label and score.

    The noun is the first synonym, lower-cased. It is plural when it ends in ``s`` but not in
    ``ss``, ``us`` or ``is``; plurals get no article, other nouns ``an`` before a vowel letter,
    else ``a``. The percentage is truncated. The template is picked by a hash of ``key``, so a
    retry gives the same caption.
    """
    noun = F.lower(F.substring_index(label, ", ", 1))
    plural = (
        noun.endswith("s") & ~noun.endswith("ss") & ~noun.endswith("us") & ~noun.endswith("is")
    )
    article = F.when(plural, F.lit("")).when(noun.rlike("^[aeiou]"), F.lit("an ")).otherwise(
        F.lit("a ")
    )
    percent = (score.cast("double") * F.lit(100.0)).cast("int")
    pick = F.pmod(key, F.lit(len(CAPTION_TEMPLATES)))
    phrase = F.concat(article, noun)
    caption = None
    for i, t in enumerate(CAPTION_TEMPLATES):
        filled = F.format_string(t, phrase, percent)
        caption = F.when(pick == i, filled) if caption is None else caption.when(pick == i, filled)
    return {"noun": noun, "article": article, "percent": percent, "caption": caption}


def caption_predictions(best: DataFrame) -> DataFrame:
    """``message_id, noun, article, percent, caption`` for each best prediction."""
    cols = caption_columns(F.col("label"), F.col("score"), F.col("message_id"))
    return best.select("message_id", *[cols[c].alias(c) for c in ("noun", "article", "percent", "caption")])


def event_outcomes(predictions: DataFrame) -> DataFrame:
    """One outcome per event, tested in order: ``malformed`` 500, ``unsupported_type`` (no
    status), ``fetch_failed`` 503, ``inference_failed`` 500 (an object that could not be
    scored, such as an empty one, or an unlabelled top class), ``no_confident_prediction`` 503, else ``ok`` 200 with the caption."""
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit("malformed"))
        .when(~F.col("supported"), F.lit("unsupported_type"))
        .when(~F.col("fetched"), F.lit("fetch_failed"))
        .when((F.size("top") == 0) | F.col("unlabeled"), F.lit("inference_failed"))
        .when(F.col("best").isNull(), F.lit("no_confident_prediction"))
        .otherwise(F.lit("ok"))
    )
    status = None
    for name, code in OUTCOME_STATUS:
        if code is None:
            continue
        status = (F.when(F.col("outcome") == name, F.lit(code)) if status is None
                  else status.when(F.col("outcome") == name, F.lit(code)))
    with_outcome = predictions.withColumn("outcome", outcome)
    cols = caption_columns(F.col("best.label"), F.col("best.score"), F.col("message_id"))
    ok = F.col("outcome") == "ok"
    return with_outcome.select(
        "message_id",
        "outcome",
        status.cast("int").alias("status"),
        *[F.when(ok, cols[c]).alias(c) for c in ("noun", "percent", "caption")],
    )


def resend_outcomes(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each event delivered more than once with the same type and body: ``first_message_id``,
    ``deliveries``, the first one's ``outcome``, and whether all deliveries got the same outcome
    (with its status, noun and percentage) and the same caption.

    Bodies are told apart by digest, and only digests are grouped. Equal events name the same
    object, so a differing outcome shows a fault in the job that answered them.
    """
    answer, caption = F.struct("outcome", "status", "noun", "percent"), F.struct("caption")

    def same(value: Column) -> Column:
        return F.min(value).eqNullSafe(F.max(value))

    delivered = events.select("message_id", "ce_type", F.sha2("body", 256).alias("digest"))
    return (
        delivered.join(outcomes, "message_id")
        .groupBy("ce_type", "digest")
        .agg(
            F.min("message_id").alias("first_message_id"), F.count(F.lit(1)).alias("deliveries"),
            F.min_by("outcome", "message_id").alias("outcome"),
            same(answer).alias("same_outcome"), same(caption).alias("same_caption"),
        )
        .where("deliveries > 1")
        .drop("ce_type", "digest")
    )


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Events per outcome and status."""
    return outcomes.groupBy("outcome", "status").agg(F.count(F.lit(1)).alias("events"))
