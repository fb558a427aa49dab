"""Structured Streaming jobs for workbooks and releases that arrive over time.

Every job reads its input folder as a file stream with a declared schema,
keeps its progress in a checkpoint folder and writes through an idempotent
sink: each micro-batch replaces exactly the partitions tagged with its batch
id, so a batch replayed after a failure overwrites its own output instead of
adding a second copy. Run them with ``availableNow`` to process what has
arrived and stop, or continuously with a processing-time trigger.
"""
