"""Models trained on the fills with Spark ML or grouped statistics."""
