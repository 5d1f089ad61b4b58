"""Training as Spark jobs: sample staging, epochs, exact synchronous steps and full runs."""
