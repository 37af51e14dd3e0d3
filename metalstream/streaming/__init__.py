"""Structured Streaming jobs: checkpointed, restartable, exactly-once into file sinks."""
