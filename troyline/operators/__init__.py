"""Reusable DataFrame transformations for any number of keyed time series, indexed by ``obs_date``.

Raw data can have unbounded rows per key, so it is only reduced with map-side partial aggregation (``dedupe``)
or explicitly spread across partitions (``skew``). After that, a series has one row per date, so its size is
bounded by the date range regardless of table size. Window functions are applied only to such rows.
"""
