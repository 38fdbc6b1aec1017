"""Incremental loads that rewrite only the data affected by late-arriving or corrected rows.

Each job creates its published table if needed, then applies the changes. Every step is an atomic
load, so an interrupted job can safely be rerun. Source high-water marks are committed with the same
load, so no rows are missed between runs.
"""
