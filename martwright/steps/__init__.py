"""Individual steps of the refresh pipeline, each runnable in isolation on its most relevant table.

Use them to debug a published metric by inspecting the row-level output of a single rule, join or window.
"""
