"""postflow: ingest, validate, land and clean social-media post records with Spark.

Posts arrive as JSON messages on a topic, are landed as one document per post id
in an object-store lake, and are cleaned in batch and as a stream into a serving
table. Every step is a DataFrame -> DataFrame or Column -> Column function so the
same rules run in batch jobs and in Structured Streaming queries.
"""

__version__ = "0.1.0"
