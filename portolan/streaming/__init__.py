"""Structured Streaming jobs over a landing folder of arrivals extracts.

Every job uses ``foreachBatch`` with a checkpoint folder, and each micro-batch writes its
output into its own ``batch_id`` partition with dynamic partition overwrite. A batch's
output depends only on its input and on what batches before it stored, so a batch that is
re-run after a stop rewrites exactly the same partition: nothing is lost or repeated.
"""
