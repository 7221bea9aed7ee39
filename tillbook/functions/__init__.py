"""Column expressions shared by the bank and shop jobs. All of them run inside the JVM."""
