"""kelp: keyed event logs turned into tables with Spark.

The library reads keyed message logs (a sequence number, a key and a text
payload per record) and keeps tables over them: word counts, counts of each
user's current preference with retractions, and per-account balances. Every
job is a plain DataFrame function that runs in batch, and the stateful ones
also run on Structured Streaming with checkpointed restarts.

Packages:

- ``kelp.sources``: log readers and writers, keyed-record sinks.
- ``kelp.functions``: column expressions (case folding, tokens, JSON decoding,
  rounding, number and time printing, wire encodings).
- ``kelp.operators``: keyed operators (one record per seq, latest per key,
  counts with retractions, ordered running aggregates, folds, sketches).
- ``kelp.plans``: the batch jobs of each log family.
- ``kelp.streaming``: the streaming forms of those jobs.
- ``kelp.jobs``: one entry function per job, taking a session and the folder
  that holds the log tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
