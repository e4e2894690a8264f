"""Column expressions for channels, goals, paths, text and time. All of them run in the JVM."""
