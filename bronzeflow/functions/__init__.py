"""Column functions (JVM built-ins) and the Arrow UDFs for ZIP and JSON payloads."""
