"""Named jobs over a folder of parquet tables.

Every public function here takes ``(spark, data_dir)`` (plus keyword parameters
with the dashboard's defaults), reads the tables it needs from ``data_dir`` and
returns a lazy DataFrame.  Jobs that store tables write them under the shared
folder named by ``spark.checkpoint.dir`` unless given an output folder.
"""
