"""Data quality: validation, table constraints, feed profiling and reconciliation.

Validation runs in two stages. Row-level validation (:mod:`.rows`) quarantines invalid rows and
passes the rest through. Increment-level validation (:mod:`.increments`) rejects an entire increment
if its remaining rows violate uniqueness or length constraints.
"""
