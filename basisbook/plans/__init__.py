"""Batch jobs that read from a store and their inputs, and write tables back to the store.

Every job is idempotent: rerunning it after a success or a failure produces the same tables.
"""
