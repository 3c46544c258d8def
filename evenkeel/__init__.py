"""evenkeel: event analytics on Spark.

Three event jobs, written as DataFrame functions that run the same way in batch and, where Spark
allows, in Structured Streaming:

* fleet telemetry: strict decoding of car readings, low tire pressure alarms, weather and driver
  enrichment (from tables, or from a caller's service), arrival-order checks on the hubs, and
  windowed fuel efficiency comparisons (``operators.telemetry``, ``operators.lookup``,
  ``operators.arrivals``, ``operators.fuel``);
* object-store notifications: envelope decoding, subscription handshakes and object records
  (``operators.notifications``);
* storage CloudEvents: URL resolution, object fetch (from the object table or a caller's
  fetcher), scoring, labelling and captions (``operators.cloudevents``, ``operators.fetch``,
  ``operators.classify``).

Lookups are plain joins that Spark plans by the size of the lookup table.

``plans`` wires the operators into whole jobs over a folder of tables, ``streaming`` runs them
continuously, ``sources`` and ``sinks`` hold the readers and writers.
"""

__version__ = "0.1.0"
