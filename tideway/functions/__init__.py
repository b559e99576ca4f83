"""Column expressions shared by the jobs. All are built-in Spark functions and run in the JVM."""
