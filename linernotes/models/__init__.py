"""Models trained on the reviews.

Parameters that grow with the data, such as per-artist values or vectors, are stored as tables and
joined in Spark. MLlib models only ever hold a fixed number of coefficients or centroids.
"""
