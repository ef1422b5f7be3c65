"""Physical helpers (skew-safe joins, lineage cuts) and the read-through engine."""
