"""Column expressions shared by the loads and reports. All of them run inside the JVM."""
