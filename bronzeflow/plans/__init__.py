"""The jobs: bronze ingestion, silver maintenance and reports.

Every job here takes a Spark session and the folder holding the landing
tables, and returns a DataFrame.  The composable steps they are built from
take and return DataFrames, so they also run over bronze tables or streams.
"""
