"""End-to-end jobs. Each is called as ``job(spark, inputs)`` and returns a DataFrame.

``inputs`` is a directory of named inputs or one path per input (see ``sources.inputs``). Jobs that
write tables, reports or models also take an ``output_dir`` (see ``sources.outputs``).
"""
