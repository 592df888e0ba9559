"""DataFrame transformations, for use on their own or in the staged jobs.

Most are lazy. Those that need a global ordering, a size measurement or multiple passes trigger
Spark jobs when called, and checkpoint to the shared directory.
"""
