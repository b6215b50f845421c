"""Named jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet
exports (``order_msgs``, ``member_msgs``, ``order_state``, ``file_actions``,
``catalog_partitions``) and returns a DataFrame.  Jobs that write tables do
so under a fresh folder of the session's shared checkpoint directory and
return what they wrote, read back from disk.
"""
