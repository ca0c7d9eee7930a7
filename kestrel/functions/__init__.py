"""Column expressions shared by the operators.  All are built-in Spark SQL
expressions, so they run inside the JVM with no Python in the row path."""
