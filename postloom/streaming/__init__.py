"""Streaming jobs that incrementally update a stored result as rows or files arrive in any order.

Each job takes streaming DataFrames and an output folder, processes the data received since its last
run in that folder, and returns the stored result. Late data is always accepted, so there are no
watermarks.

Replaying a micro-batch after a restart is safe. A batch either upserts the new values for its keys,
which is idempotent, or carries an idempotency key and is skipped if it was already committed.
"""
