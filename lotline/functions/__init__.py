"""Column functions for parsing and cleaning listing text. All use built-in expressions, so they run in the JVM."""
