"""Jobs over a folder of landed tables: each takes (spark, base, **parameters).

``base`` is the folder holding ``<table>.parquet`` files. Parameters default to
the values the shop runs with.
"""
