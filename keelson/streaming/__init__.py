"""Structured Streaming forms of the jobs: continuous enrichment with checkpointed progress,
a stateful changelog of a keyed table, checkpointed upserts and restarts after failures."""
