"""Jobs that incrementally update stored tables from feeds, via streaming or repeated batch loads.

Each `follow_*` function takes streaming DataFrames, such as those from `feeds.read_feed`, and
starts a query. The query stops after processing all available data, or keeps running if given an
`interval`. Restarting with the same store resumes from the checkpoint. Duplicates are ignored and
late rows are never dropped, so results don't depend on batch boundaries or restarts.
"""
