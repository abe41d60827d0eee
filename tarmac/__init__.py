"""tarmac: Spark-native operators and jobs that turn raw airline operations feeds
into trusted analytics tables.

Layers
------
* ``tarmac.sources``   - incremental JSON ingest with lineage, table publishing.
* ``tarmac.functions`` - column expressions: trimming, strict time/number parsing,
  exact half-up rounding.
* ``tarmac.operators`` - schema-independent DataFrame operators: standardize,
  validate and split, keyed deduplication, latest-per-key, Type 2 history,
  lookups, point-in-time joins, graph walks, sketches.
* ``tarmac.plans``     - the airline pipeline (raw -> silver -> gold) and its
  reports, expressed with those operators.
* ``tarmac.streaming`` - Structured Streaming versions of the keyed tables.
"""

__version__ = "0.1.0"
