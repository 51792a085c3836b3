"""Column expressions shared by several operators; all run inside the JVM."""
