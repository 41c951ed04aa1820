"""Product-review text analytics on Spark.

``sources`` reads review JSON Lines and writes Parquet and CSV; ``functions``
holds column expressions (vote cleaning, text joining, hashing, stop lists);
``operators`` holds the feature-and-model chains, saveable stages, the Newton
classifier, coefficient tables and the model registry; ``plans`` composes them
into queries over a folder of review tables; ``streaming`` runs staging and
scoring on arriving files.
"""
