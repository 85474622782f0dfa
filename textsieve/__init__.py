"""textsieve: prepare labelled message text and classify it as spam or ham on Spark.

The package turns differently shaped message sources into one cleaned corpus,
publishes it as a catalog table, trains a TF-IDF + multinomial Naive Bayes
model with Spark MLlib, scores tables and streams, and returns evaluation and
monitoring reports as DataFrames.

Layout:

* ``textsieve.functions``  column expressions (text cleaning, label rules)
* ``textsieve.sources``    source registry, loading, catalog tables
* ``textsieve.operators``  DataFrame operators (corpus, features, model, metrics, ...)
* ``textsieve.plans``      whole jobs that compose operators and write results
* ``textsieve.streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
