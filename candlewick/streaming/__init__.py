"""Tables maintained incrementally from a stream.

Corrections can arrive years late and no row may be dropped, so a watermark could never evict state.
State is therefore stored in merged tables rather than on the executors. Each micro-batch merges its
rows into them and recomputes only the affected bars, cells or companies. Spark may replay a batch
after a restart, so every update is idempotent.
"""
