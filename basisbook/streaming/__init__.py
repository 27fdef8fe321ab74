"""Streaming jobs that incrementally update the tables in a store.

Transactions can be backdated by years and quotes can be revised, so no job sets a watermark: late
data is never dropped, and results do not depend on arrival order or micro-batch boundaries.

Each function returns a `DataStreamWriter`; the caller sets the trigger and starts the query.
Checkpoints are kept in the store, and a restart neither loses nor duplicates data.
"""
