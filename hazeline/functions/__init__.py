"""Column expressions shared by all jobs. All are evaluated entirely in the JVM."""
