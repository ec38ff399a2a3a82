"""Column-level helpers: message splitting, strict number and time parsing, CSV
encoding and Java-style number rendering. All of them build JVM-side Spark
expressions except the JSON value search, which needs a recursive walk."""
