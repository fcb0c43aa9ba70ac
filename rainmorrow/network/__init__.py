"""Small dense networks: Spark distributes the rows, and NumPy does the computation in each task."""
