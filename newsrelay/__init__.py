"""newsrelay: news-article analytics on Apache Spark.

Ingests keyed JSON article messages, archives and compacts them, counts
articles and words in 50-second windows, fits an LDA topic model over
article text, keeps keyed serving tables current and answers dashboard
queries. Every job is a composition of DataFrame, Spark ML and Structured
Streaming operators, so Catalyst plans the work and executors run it.

Layout:
    functions/  column expressions (JSON fields, time, text, vectors)
    sources/    readers: tables, JSON dumps, CSV dialects, message topics
    sinks/      writers: CSV dialects, versioned serving tables
    operators/  DataFrame -> DataFrame building blocks
    plans/      complete jobs taking (spark, folder) and returning a DataFrame
    streaming/  Structured Streaming jobs over the message topic
"""

__all__ = ["session"]
