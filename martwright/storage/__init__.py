"""Table storage: layers, merged tables, quarantine and scratch space.

Data is always written to a new folder and published atomically through a small commit file. Readers see either
the old state or the new one, never a mix, and no job deletes data written by an earlier run.
"""
