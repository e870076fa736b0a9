"""tallyhouse: a daily two-channel sales batch and its warehouse, on Spark.

``functions`` holds column expressions, ``operators`` DataFrame operators,
``sources`` readers and writers, ``plans`` the batch jobs and table-level
reports, ``streaming`` the streaming jobs. See the README for a tour.
"""
