"""Column expressions for payloads, record keys and time. All of them run inside the JVM."""
