"""Operators for preparing language-model training data at corpus scale.

Every operator takes and returns DataFrames.  Texts are processed where Spark
partitions them, in Arrow batches of bounded size; what has to meet across
documents travels as fixed-width hashes and is combined by Spark aggregations
and joins.
"""
