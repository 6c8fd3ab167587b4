"""Every job and study as a function of `(spark, data_dir)`, for a directory of standard tables.

These jobs write their stages to a new scratch directory. To keep their outputs, call the entry
points in `bondsieve.plans` and `bondsieve.streaming` with your own output directory.

Each `x_sql` module is a plain DuckDB SQL reference implementation of module `x`, where SQL can
express it, and is not designed to scale. The tests compare the two.
"""
