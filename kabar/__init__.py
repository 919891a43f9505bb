"""kabar: sentiment and topic analytics over social posts, built on Spark.

The package turns raw post feeds, stored posts, labelled posts and long papers
into tables: cleaned text, word and sentiment counts, a three-class sentiment
classifier, phrase models, dictionaries, topic models, coherence scores and the
tables behind a topic explorer.  Every job is a Spark DataFrame plan (batch or
Structured Streaming), so the same code runs on a laptop and on a cluster.

Layout:

* ``kabar.functions`` - column expressions (text cleaning, tokenising, times).
* ``kabar.sources``   - readers and writers of tables, files and streams.
* ``kabar.operators`` - DataFrame -> DataFrame operators (counts, phrases,
  dictionaries, classifier, topic models, coherence, topic views, grid tables).
* ``kabar.streaming`` - long-running streaming jobs (ingest, live monitor).
* ``kabar.plans``     - complete jobs over a folder of tables, one per result.
"""

__version__ = "0.1.0"
