"""Jobs: functions with the signature ``(spark, input_dir, ...)`` that apply operators to the inputs.

Jobs that write data take an ``output_dir``, which defaults to a new directory under the session's
shared checkpoint directory. Each ``name_sql.py`` module is a DuckDB SQL reference implementation of
``name.py``, and the tests compare their results.
"""
