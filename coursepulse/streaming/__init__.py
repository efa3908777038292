"""Structured Streaming jobs built from the shared operators.

Each job reads a streaming DataFrame, hands every micro-batch to ``foreachBatch`` and writes
replay-safe results: a batch's rows go to their own ledger partition, which appears whole or
not at all, so a batch re-run after a failure or restart finds its earlier attempt in place
and adds nothing.
"""
