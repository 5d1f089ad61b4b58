"""Neural network models and the computations a Spark task runs on each batch of images."""
