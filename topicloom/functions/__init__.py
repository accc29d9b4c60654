"""Column expressions. All of them run inside the JVM, and none starts a job."""
