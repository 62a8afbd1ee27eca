"""Jobs over the lake's tables: each function takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the tables as ``<name>.parquet``.
"""
