"""Writers for directories, catalog tables and topics.

Writers never overwrite or delete files. New data is written to a new directory and committed
atomically once complete; see :mod:`bookwright.sinks.editions`.
"""
