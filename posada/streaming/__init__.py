"""Publishing to topics and Structured Streaming jobs over them.

Transport is a parameter: a Kafka topic in production, or a folder of files
(JSON lines or Parquet with the Kafka columns) that the file stream source
reads, which is how the jobs run without a broker.
"""
