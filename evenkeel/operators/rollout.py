"""Compare image models on the same objects before one takes over from another.

Every object is fetched once and given to all models in the task that holds its bytes; only the best
classes of each model move on. A model that fails on an object affects neither the other models nor
other objects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.workers import PerWorker
from evenkeel.operators import classify
from evenkeel.operators.cloudevents import normalize_cloudevents, object_location, resolve_object_urls
from evenkeel.operators.fetch import Fetcher, fetch_urls

#: From a table of distinct ``url`` to ``url`` and ``content``, NULL for what cannot be fetched.
FetchAll = Callable[[DataFrame], DataFrame]

_TOP = pa.list_(pa.struct([("rank", pa.int32()), ("class_id", pa.int32()), ("score", pa.float32())]))


def fetch_each(make_fetcher: Callable[[], Fetcher]) -> FetchAll:
    """Fetch with a caller's function from a URL to bytes, made once per worker."""
    return lambda urls: fetch_urls(urls, make_fetcher).select("url", "content")


def fetch_stored(objects: DataFrame) -> FetchAll:
    """Fetch from a table of ``location`` and ``content``."""
    stored = objects.select("location", "content")
    return lambda urls: urls.withColumn("location", object_location()).join(
        stored, "location", "left").select("url", "content")


def _scored(contents: DataFrame, models: Mapping[str, classify.LoadModel], k: int) -> DataFrame:
    """``url``, ``fetched``, and the top-k classes of every model by its name, NULL where it fails."""
    held = {name: PerWorker(load) for name, load in models.items()}

    def best(model: Callable[[bytes], np.ndarray], content: bytes | None) -> list | None:
        if content is None:
            return None
        try:
            return classify.best_classes(np.asarray(model(content), dtype=np.float32), k)
        except Exception:  # a model that fails has no answer for this object
            return None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = {name: model.get() for name, model in held.items()}
        for batch in batches:
            tops: dict[str, list] = {name: [] for name in loaded}
            for value in batch.column(1):
                content = value.as_py()
                for name, model in loaded.items():
                    tops[name].append(best(model, content))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1).is_valid(), *[pa.array(t, _TOP) for t in tops.values()]],
                names=["url", "fetched", *tops],
            )

    top = "array<struct<rank:int,class_id:int,score:float>>"
    schema = ", ".join(["url string, fetched boolean", *[f"`{name}` {top}" for name in models]])
    return contents.select("url", "content").mapInArrow(score, schema)


def _answer(top: Column, threshold: float) -> tuple[Column, Column]:
    """Outcome and label of an object's labelled top classes."""
    best = F.get(F.filter(top, classify.is_confident(threshold)), 0)
    outcome = (
        F.when(~F.col("fetched"), F.lit("fetch_failed"))
        .when((F.size(top) == 0) | classify.lacks_label(top), F.lit("inference_failed"))
        .when(best.isNull(), F.lit("no_confident_prediction"))
        .otherwise(F.lit("ok"))
    )
    return outcome, F.when(outcome == "ok", best["label"])


def compare_models(
    events: DataFrame,
    fetch: FetchAll,
    present: classify.LoadModel,
    candidate: classify.LoadModel,
    labels: DataFrame,
    *,
    threshold: float = classify.THRESHOLD,
    k: int = classify.TOP_K,
) -> DataFrame:
    """One row per distinct object URL of ``events``: the outcome and label that each model gives
    (those of the classifier job), and whether they ``changed``.

    ``labels`` is the class label table of :func:`classify.compose_labels`, validated when it was
    made. An object that cannot be fetched has the outcome ``fetch_failed`` under both models.
    """
    urls = resolve_object_urls(normalize_cloudevents(events)).where("url is not null").select("url").distinct()
    scored = _scored(fetch(urls), {"present": present, "candidate": candidate}, k)
    named = classify.with_labels(scored, ["present", "candidate"], labels)
    answers = {}
    for model in ("present", "candidate"):
        answers[f"{model}_outcome"], answers[f"{model}_label"] = _answer(F.col(model), threshold)
    report = named.select("url", *[column.alias(name) for name, column in answers.items()])
    same = F.col("present_outcome").eqNullSafe(F.col("candidate_outcome")) & (
        F.col("present_label").eqNullSafe(F.col("candidate_label")))
    return report.withColumn("changed", ~same)
