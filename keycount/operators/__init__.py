"""DataFrame operators.  Aggregations take ``(df, key, by=())`` and return a lazy DataFrame."""
