"""Structured Streaming forms of the intake jobs.

Every stream reads its input with ``readStream``, keeps progress (and any per-key state)
in a checkpoint under the session's shared checkpoint folder, and writes through an
exactly-once sink: the file sink's commit log, or ``foreachBatch`` writing one folder per
batch id with overwrite, so a replayed batch replaces its own output instead of adding to
it.  The ``run_*`` functions drive a stream over the input that exists now
(``availableNow``) and return what the sink holds, which is how backfills and tests use
them; a service passes a processing-time trigger and leaves the query running.
"""
