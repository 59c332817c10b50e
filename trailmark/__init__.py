"""Click-to-checkout attribution on Spark.

Messages from a click feed and a checkout feed are decoded, validated and
grouped into per-(user, product) inactivity sessions; each session's earliest
checkout is attributed to a click and appended to a result table, in batch
or as a Structured Streaming job.
"""
