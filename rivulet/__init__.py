"""rivulet: event-stream analytics as Spark DataFrame jobs.

The package turns raw broker records, click and server logs, bids, price
ticks, order events, payments and moves into analytics tables: decoded
topics, tumbling and cumulative windows, top-N rankings, deduplication,
lookup / as-of / interval / window joins, row-pattern matches and keyed
running state.  Every job is a plain ``DataFrame -> DataFrame`` function, so
the same code serves batch reads and Structured Streaming where Spark allows.

Layout:
  sources/    readers for tables and broker-record envelopes, payload parsers
  functions/  Column expressions (hashes, address math, time, JSON, text)
  operators/  reusable relational operators (windows, joins, ranking, patterns)
  sinks/      writers: tables, partition commits, upserts, topics, key-value hashes
  streaming/  Structured Streaming versions and keyed-state handlers
  plans/      the analytics jobs themselves, one function per job
"""

__version__ = "0.1.0"
