"""End-to-end pipelines built from the operators.

A *job* is named ``run_...``: it reads files and publishes its outputs to a folder. A *report*
takes ``(spark, data_dir)``, reads the Parquet tables in that folder and returns a DataFrame. A
report that wraps a job exports the table in the job's input format and runs the job in a
scratch folder.
"""
