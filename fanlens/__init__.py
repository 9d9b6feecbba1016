"""fanlens: audience profiling of influencer cohorts on Spark.

Given a dated follow graph, dated cohort lists and dated tables of user
attributes and activity, fanlens enriches each follow edge with the fan's
attributes, bands them into 13 categorical features (110 feature values),
counts each account's audience per feature value, turns counts into
per-account shares and compares a cohort of influencers with a baseline
cohort by Welch's t-test, one test per feature value.  Everything is a
DataFrame transformation, so the work stays distributed from scan to sink.

Package layout:

* ``fanlens.sources``   - table readers, text formats, snapshots, writers
* ``fanlens.functions`` - column expressions (bands, draws, Student-t tail)
* ``fanlens.operators`` - DataFrame -> DataFrame building blocks
* ``fanlens.plans``     - end-to-end jobs over a folder of tables
* ``fanlens.streaming`` - incremental versions of the counting jobs
"""

__version__ = "0.1.0"
