"""Structured Streaming versions of the jobs, reading files from the landing zone.

Rows may arrive days late, duplicated or out of order, and none may be dropped, so no watermarks
are used. Keyed lookup state is kept in Spark's on-disk state store. All other state is kept in
store tables and committed atomically with the stream's results and batch id.
Each function starts its query and returns it.
"""
