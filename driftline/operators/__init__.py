"""DataFrame-to-DataFrame transformations.

A *series* table has key columns, a date ``ds`` and a value ``y``, with one row per key and day.
The size of a series is therefore bounded by the number of days, regardless of how many raw rows
were aggregated into it. This makes per-key windows and model fits safe on skewed input.
"""
