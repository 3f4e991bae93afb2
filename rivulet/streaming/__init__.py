"""Structured Streaming forms of the jobs and keyed-state handlers.

Streams read a broker (``format("kafka")``) in production; here every stream
can also replay a stored table with ``rivulet.sources.tables.stream_table``,
which is how the stream forms are tested.  Checkpoints live under the shared
folder named by ``spark.checkpoint.dir``.
"""
