"""Continuous versions of the jobs on Structured Streaming.

Every job takes a streaming DataFrame (Kafka, a file folder, or a stored table
read as a stream) and writes to checkpointed sinks, so a stopped job resumes
from its checkpoint without losing or repeating output.
"""
