"""Job entry points. Each plan takes ``(spark, data_dir)``, reads tables from that directory and returns a DataFrame.

Batch plans that read only candidates, voters and votes also accept a store in place of the directory.

Plans never modify ``data_dir``. Plans that write tables also accept a ``work_dir`` for their output, which
defaults to scratch storage. When a ``work_dir`` is reused, streams and stores resume from their previous state,
while an existing plain table raises an error instead of being overwritten.
"""
