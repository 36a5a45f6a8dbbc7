"""Column builders. They take column names or Spark SQL expressions and run inside the JVM."""
