"""jobsift: job-market analytics on Spark.

Landed job postings from mixed feeds are conformed, cleaned, enriched with
lexicons and a gazetteer, split into a star model and analysed (descriptive
statistics, ANOVA, PCA, k-means segmentation, salary forecasts).  Every job is
a plain function over DataFrames so it composes with ``DataFrame.transform``
and lets Catalyst plan the whole pipeline at once.

Layout:

* ``functions`` - column expressions (folding, parsing, lexicon matching).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``sources`` - readers and flatteners for landed feeds and files.
* ``streaming`` - incremental and stateful jobs.
* ``plans`` - end-to-end jobs that take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
