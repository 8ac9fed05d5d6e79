"""eventloom: log and event analytics on Spark DataFrames and Structured Streaming.

``functions`` holds column expressions, ``sources`` the batch and streaming
inputs, ``operators`` the DataFrame-to-DataFrame steps, ``streaming`` the
replay-safe sinks and micro-batch jobs, ``plans`` the ready-made jobs
that read a folder of tables and return a DataFrame, and ``apps`` the
command-line launcher (``python -m eventloom``).
"""
