"""Structured Streaming forms of the jobs: the same operators over file or
Kafka streams, with checkpoints, watermarks and keyed state."""
