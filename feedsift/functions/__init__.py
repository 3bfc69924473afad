"""Native column expressions. Nothing in this package reads data, shuffles or runs outside the JVM."""
