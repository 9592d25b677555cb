"""mailflow: email archive analytics on Apache Spark.

Raw message files become a typed ``messages`` table; the jobs on top of it
count mail per person and day, separate direct mail from broadcasts, and
measure how quickly replies follow the messages they answer.  Every job is a
DataFrame transformation, so the same code runs over a stored archive in
batch or over a live drop folder with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
