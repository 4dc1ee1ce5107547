"""DataFrame-to-DataFrame transformations.

Only two kinds of group are known to be small enough for a single task: a ticker's current bars
(at most one per calendar day) and the contents of one file. Everything else, such as raw
deliveries, a model's scores or duplicates of a statement, is pre-aggregated before the shuffle,
split into chunks or salted.
"""
