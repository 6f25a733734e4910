"""verso: versioned dataset publishing and Git-like file history on Spark DataFrames.

Catalog responses are resolved to dated CSV versions, new versions are committed with a
``latest.json`` pointer, and the file history (refs, commits, file changes, blobs) is read and
written as ordinary tables with joins, aggregates and partitioned windows.
"""
