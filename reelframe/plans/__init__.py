"""Query plans: one function per analysis, each taking (spark, data_dir)
and returning a lazy DataFrame.  Modules also hold reference SQL (DuckDB
dialect) that states what some of the analyses return."""
