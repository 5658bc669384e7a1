"""Column expressions: text, time, feed codes and geography. All of them run in the JVM."""
