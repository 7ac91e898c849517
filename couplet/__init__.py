"""couplet: pairwise feature engineering and stacked forest regression on Spark.

The library reads pair tables (two atoms of one molecule, with a coupling
constant to learn), attaches both atoms' element and coordinates, derives the
pair distance and group-relative statistics, prepares finite model inputs,
fits stacked random forests and scores new pairs.  Every step is a DataFrame
transformation or a ``pyspark.ml`` stage, so it runs unchanged from a laptop
to a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
