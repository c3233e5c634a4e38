"""The analytical jobs. Each module holds DataFrame functions (tables in, result out), a
runner per job taking ``(spark, base)`` where ``base`` is the folder holding the tables, and,
where the result is fully determined, DuckDB SQL that states the same result for testing."""
