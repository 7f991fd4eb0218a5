"""Structured Streaming variants of the jobs: checkpointed, restartable, exactly-once sinks."""
