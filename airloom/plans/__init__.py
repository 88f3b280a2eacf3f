"""Named jobs that compose the operators into the air-quality pipeline.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir``, writes its tables into a run folder under the cluster's
checkpoint folder and returns its result as a DataFrame.
"""
