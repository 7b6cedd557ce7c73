"""Built-in jobs for a provider directory, each a function that takes ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``NAME.parquet`` and is never modified. Jobs write to a
new lakehouse in the cluster's shared directory, unless they accept a ``catalog`` and one is given.
To run the other jobs on your own catalog, call their underlying ``twinsift.plans`` steps directly.
"""
