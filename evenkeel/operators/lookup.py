"""Enrichment through a caller's lookup service, for answers no table of the job holds.

A service is a function from the distinct keys to the same keys with ``status`` and ``body``, as
an HTTP service would reply. :func:`client_service` makes one from a Python client, called in
Arrow batches with one client per worker; :func:`stored_replies` answers from a table. Each key is
looked up once and the replies are joined back to every row with that key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from evenkeel.functions import json as J
from evenkeel.functions.workers import PerWorker
from evenkeel.operators.joins import materialize

Client = Callable[[Mapping[str, object]], str]
Service = Callable[[DataFrame], DataFrame]

#: Per reply type: the test of a member's JSON type, and the value of an absent or null member.
_MEMBERS = {
    "string": (lambda t: t == "STRING", ""),
    "bigint": (lambda t: t == "BIGINT", 0),
    "double": (J.is_number_type, 0.0),
}


def client_service(make_client: Callable[[], Client]) -> Service:
    """A service that asks a client for each key: its text has status 200, a call that raises
    has none."""

    def serve(keys: DataFrame) -> DataFrame:
        held = PerWorker(make_client)

        def run(batches):
            client = held.get()
            for pdf in batches:
                statuses, bodies = [], []
                for record in pdf.to_dict("records"):
                    try:
                        bodies.append(client(record))
                        statuses.append(200)
                    except Exception:  # a failed call fails only its key
                        bodies.append(None)
                        statuses.append(None)
                yield pdf.assign(status=pd.Series(statuses, dtype="Int32", index=pdf.index),
                                 body=pd.Series(bodies, dtype=object, index=pdf.index))

        replied = [StructField("status", IntegerType()), StructField("body", StringType())]
        return keys.mapInPandas(run, StructType([*keys.schema.fields, *replied]))

    return serve


def stored_replies(replies: DataFrame) -> Service:
    """A service that answers from a table of the key columns, ``status`` and ``body``; a call
    for a key without a row fails."""
    return lambda keys: keys.join(replies, keys.columns, "left")


def enrich_via_lookup(
    df: DataFrame, on: Sequence[str], service: Service, reply: Mapping[str, str]
) -> DataFrame:
    """Add the ``reply`` members (name to ``string``, ``bigint`` or ``double``) that ``service``
    gives for the key columns ``on``, and ``error``.

    ``error`` is ``lookup_failed`` when the call fails or its status is not 200, and ``bad_reply``
    when the body is not a single JSON object or a member has another type; the members are NULL
    then. An absent or null member gives 0 or an empty text. Rows whose key columns are all NULL
    are not looked up: members and ``error`` are NULL.
    """
    some = reduce(or_, [F.col(c).isNotNull() for c in on])
    keys = df.select(*on).filter(some).distinct()
    # written once, so that every key is asked for once however the replies are used
    replied = J.with_variant(materialize(service(keys)), F.col("body"))
    v = F.col("_v")
    well_formed = J.is_object(v, F.col("body"))
    for name, type_ in reply.items():
        found = J.member_type(v, f"$.{name}")
        fits = found.isNull() | (found == "VOID") | _MEMBERS[type_][0](found)
        well_formed = well_formed & F.coalesce(fits, F.lit(False))
    answered = F.coalesce(F.col("status") == 200, F.lit(False))
    error = F.when(~answered, "lookup_failed").when(~well_formed, "bad_reply")
    members = [
        F.when(error.isNull(), F.coalesce(F.try_variant_get(v, f"$.{n}", t), F.lit(_MEMBERS[t][1])))
        .cast(t).alias(n)
        for n, t in reply.items()
    ]
    answers = J.evaluate_once(
        replied, [F.col(c).alias(f"_k_{c}") for c in on], [*members, error.alias("error")]
    )
    same_key = reduce(and_, [df[c].eqNullSafe(answers[f"_k_{c}"]) for c in on])
    joined = df.drop(*reply, "error").join(answers, same_key, "left")
    return joined.drop(*[f"_k_{c}" for c in on])
