"""Jobs: each reads tables from a folder and returns its result DataFrame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``. Jobs that
must leave files behind (quarantine tables, saved rounds, text output) write
them into a fresh folder under the session's checkpoint folder and return the
result read back from what they wrote.
"""
