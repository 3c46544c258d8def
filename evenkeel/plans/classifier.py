"""Classifier jobs over a folder of tables: each takes ``(spark, tables)``.

``tables`` holds ``cloud_events``, ``stored_objects``, ``label_lines`` and ``class_map_lines``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import classify, cloudevents, rollout
from evenkeel.operators.fetch import Fetcher
from evenkeel.plans.workspace import run_folder
from evenkeel.sinks.messages import write_table
from evenkeel.sources.tables import read_table


def labels(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """The validated class label table, written to ``path`` when given."""
    return classify.compose_labels(
        classify.read_class_map(read_table(spark, tables, "class_map_lines")),
        classify.read_label_map(read_table(spark, tables, "label_lines")),
        path=path,
    )


def predictions(
    spark: SparkSession,
    tables: str,
    *,
    label_table: DataFrame | None = None,
    events: DataFrame | None = None,
    threshold: float = classify.THRESHOLD,
    k: int = classify.TOP_K,
    load_model: classify.LoadModel | None = None,
    make_fetcher: Callable[[], Fetcher] | None = None,
) -> DataFrame:
    """Every event with its object's labelled top-k predictions (see
    :func:`classify.event_predictions`). Labels are validated before anything is scored.

    Only objects that events name are scored: by the model of ``load_model``, else with stand-in
    scores. They come from ``make_fetcher``, else from the object table."""
    label_table = labels(spark, tables) if label_table is None else label_table
    events = read_table(spark, tables, "cloud_events") if events is None else events
    if make_fetcher is None:
        objects = classify.referenced_objects(events, read_table(spark, tables, "stored_objects"))
    else:
        objects = classify.fetched_objects(events, make_fetcher)
    labelled = classify.label_object_predictions(
        classify.object_predictions(objects, k, load_model), label_table
    )
    return classify.event_predictions(events, labelled, threshold=threshold)


def scores(spark: SparkSession, tables: str, k: int = classify.TOP_K) -> DataFrame:
    """Every event with its object's top-k classes, without labels: the label files are not read."""
    events = read_table(spark, tables, "cloud_events")
    objects = classify.referenced_objects(events, read_table(spark, tables, "stored_objects"))
    scored = classify.object_predictions(objects, k).withColumn("unlabeled", F.lit(False))
    return classify.event_predictions(events, scored)


def normalize_cloudevents(spark: SparkSession, tables: str) -> DataFrame:
    """Storage CloudEvents of both deliveries in one shape."""
    return cloudevents.normalize_cloudevents(read_table(spark, tables, "cloud_events"))


def cloud_event_resends(spark: SparkSession, tables: str) -> DataFrame:
    """Storage events delivered more than once with the same body."""
    return cloudevents.cloud_event_resends(read_table(spark, tables, "cloud_events"))


def resolve_object_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The object URL of each creation event."""
    return cloudevents.resolve_object_urls(normalize_cloudevents(spark, tables))


def fetch_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Resolved URLs joined to the object table by location; only sizes leave the scan."""
    urls = resolve_object_urls(spark, tables).filter(F.col("error").isNull())
    objects = read_table(spark, tables, "stored_objects", spread_rows=False)
    return classify.fetch_objects(urls, objects)


def read_label_map(spark: SparkSession, tables: str) -> DataFrame:
    """The label map parsed into one label per uid."""
    return classify.read_label_map(read_table(spark, tables, "label_lines"))


def read_class_map(spark: SparkSession, tables: str) -> DataFrame:
    """The class map parsed into one uid per class id."""
    return classify.read_class_map(read_table(spark, tables, "class_map_lines"))


def compose_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Class id to uid to label, validated before any scoring."""
    return labels(spark, tables)


def classify_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Objects named by resolved events, scored by a model in Python workers.

    The model here is :func:`classify.byte_model`, the stand-in scores, so the result can be
    checked against the Spark-expression scorer; pass a real loader to
    :func:`classify.classify_objects` in production.
    """
    fetched = fetch_objects(spark, tables).filter(F.col("error").isNull()).select("location")
    objects = read_table(spark, tables, "stored_objects")
    wanted = objects.join(fetched.distinct(), "location", "left_semi")
    return classify.classify_objects(wanted, classify.byte_model)


def top_k_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """The five best classes of each fetched object, best first."""
    return classify.top_k_predictions(scores(spark, tables))


def label_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Top-k classes with labels; events with an unlabelled class fail."""
    return classify.label_predictions(predictions(spark, tables))


def confident_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled top-k rows scoring above the threshold."""
    return classify.confident_predictions(predictions(spark, tables))


def best_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """The best confident prediction of each event."""
    return classify.best_prediction(predictions(spark, tables))


def caption_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """A caption for each best prediction."""
    return classify.caption_predictions(best_prediction(spark, tables))


@dataclass(frozen=True)
class ClassifierOutputs:
    """Folders the classifier job writes."""

    labels: str
    outcomes: str
    captions: str

    @classmethod
    def under(cls, folder: str) -> ClassifierOutputs:
        return cls(*(os.path.join(folder, n) for n in ("labels", "outcomes", "captions")))


def run_classifier(
    spark: SparkSession,
    events: DataFrame,
    tables: str,
    outputs: ClassifierOutputs,
    *,
    threshold: float = classify.THRESHOLD,
    load_model: classify.LoadModel | None = None,
    make_fetcher: Callable[[], Fetcher] | None = None,
) -> DataFrame:
    """Build and validate the class label table, then answer every event once.

    Writes the label table, one outcome row per event and the captions of ``ok`` events; the
    outcomes are written first and the captions read back from them, so nothing is scored twice.
    Returns the written outcomes.
    """
    label_table = labels(spark, tables, outputs.labels)
    preds = predictions(
        spark, tables, label_table=label_table, events=events, threshold=threshold,
        load_model=load_model, make_fetcher=make_fetcher,
    )
    write_table(classify.event_outcomes(preds), outputs.outcomes)
    outcomes = spark.read.parquet(outputs.outcomes)
    write_table(
        outcomes.filter(F.col("outcome") == "ok").select("message_id", "caption"),
        outputs.captions,
    )
    return outcomes


def caption_storage_events(spark: SparkSession, tables: str) -> DataFrame:
    """One outcome per storage event, writing labels, outcomes and captions."""
    outputs = ClassifierOutputs.under(run_folder(spark, "caption_storage_events"))
    return run_classifier(spark, read_table(spark, tables, "cloud_events"), tables, outputs)


def event_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Events per outcome and status."""
    return classify.outcome_counts(
        classify.event_outcomes(predictions(spark, tables))
    )


def cloud_event_resend_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Whether every delivery of a re-sent storage event got the same outcome and caption."""
    outcomes = caption_storage_events(spark, tables)
    return classify.resend_outcomes(read_table(spark, tables, "cloud_events"), outcomes)


def compare_models(
    spark: SparkSession,
    tables: str,
    fetch: rollout.FetchAll,
    present: classify.LoadModel,
    candidate: classify.LoadModel,
) -> DataFrame:
    """Where the answers of two image models differ, over all objects that storage events name.
    Labels are validated before anything is fetched."""
    return rollout.compare_models(
        read_table(spark, tables, "cloud_events"), fetch, present, candidate, labels(spark, tables)
    )
