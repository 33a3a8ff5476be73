"""Column expressions shared by the jobs. All of them run inside the JVM (no Python UDFs),
except the stemmer, which is an Arrow-batched pandas UDF with a per-worker word cache."""
