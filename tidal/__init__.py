"""tidal: event-stream analytics as composable Spark DataFrame jobs.

Every job is a plain ``DataFrame -> DataFrame`` function (or a small plan that
reads its inputs from a caller-supplied folder) so that Catalyst sees the whole
logical plan: filters reach the parquet scan, aggregates run partial/final, and
heavy keys are split by sequence blocks instead of funnelled into one task.

Sub-packages:

* ``sources``   – declared-schema table readers, text files, topic decoding, seeded click generation
* ``functions`` – column expressions: change-log parsing, margin formula, tokenizer, record rendering
* ``operators`` – reusable relational building blocks: skew-safe running counts and leaders,
  the bounded-lookback margin fold, interval and history joins, stateful payment replay, routing
* ``plans``     – the named jobs, each taking ``(spark, folder)`` and returning a DataFrame
* ``streaming`` – Structured Streaming forms with checkpoints and idempotent batch writes
* ``sinks``     – text, hourly, topic, JDBC and search-index delivery
"""

__version__ = "0.1.0"
