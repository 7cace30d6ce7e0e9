"""Reports and export preparation assembled from operators, and one runnable job per report."""
