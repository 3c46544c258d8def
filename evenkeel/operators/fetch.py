"""Fetching objects through a caller's function, for URLs no object table holds.

Each distinct URL is fetched once, from Python workers (the fetcher is created once per worker); a
failed fetch fails only the events naming that URL. A worker passes objects on whenever it holds
``HELD_BYTES`` of them, however many URLs it was given at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.workers import PerWorker
from evenkeel.operators.joins import materialize

Fetcher = Callable[[str], bytes]

#: Fetched bytes that a worker holds before it passes them on (one object can be larger), and URLs.
HELD_BYTES = 16 << 20
HELD_URLS = 1000


def fetch_in_frames(
    urls: Iterable[str], fetch: Fetcher, held_bytes: int = HELD_BYTES
) -> Iterator[pd.DataFrame]:
    """``url, content, error`` of each URL, in frames that end once they hold ``held_bytes``."""
    rows: list[tuple[str, bytes | None, str | None]] = []
    size = 0

    def frame() -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["url", "content", "error"], dtype=object)

    for url in urls:
        try:
            content = bytes(fetch(url))
            rows.append((url, content, None))
            size += len(content)
        except Exception as exc:  # a failed fetch fails only its URL
            rows.append((url, None, f"fetch_failed: {type(exc).__name__}: {exc}"))
        if size >= held_bytes or len(rows) >= HELD_URLS:
            yield frame()
            rows, size = [], 0
    if rows:
        yield frame()


def fetch_urls(urls: DataFrame, make_fetcher: Callable[[], Fetcher]) -> DataFrame:
    """``url, content, error`` for every distinct ``url``, each fetched once."""
    held = PerWorker(make_fetcher)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fetch_in_frames((url for pdf in batches for url in pdf["url"]), held.get())

    distinct = urls.select("url").filter(F.col("url").isNotNull()).distinct()
    # written once, so that every URL is fetched once; Spark then knows how many bytes there are
    return materialize(distinct.mapInPandas(run, "url string, content binary, error string"))


def fetch_with(urls: DataFrame, make_fetcher: Callable[[], Fetcher]) -> DataFrame:
    """``message_id, url, content, size_bytes, error`` for each row of ``urls``
    (``message_id, url``): the bytes the caller's fetcher returns for the URL, or
    ``fetch_failed: ...`` when it raises."""
    return urls.select("message_id", "url").join(fetch_urls(urls, make_fetcher), "url", "left").select(
        "message_id", "url", "content",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.coalesce(F.col("error"), F.when(F.col("content").isNull(), F.lit("fetch_failed")))
        .alias("error"),
    )
