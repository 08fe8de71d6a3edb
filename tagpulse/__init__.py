"""tagpulse: keyword and social-event analytics on Spark.

The library turns raw activity logs, two tab-separated dictionaries (tags id to
keyword list, city id to name) and stored event-search and attendee API pages
into reports: the distinct keywords per city and day, a per day/city/keyword
event summary with the most frequent description words, and a ranking of the
people who attend those events.  Every step is a function from DataFrames to
DataFrames, so Catalyst sees the whole plan.

Sub-packages:

* ``functions`` - column expressions (field splitting, tokenizing, day keys).
* ``sources``   - readers for the raw tables, with quarantine of bad input.
* ``operators`` - lookups, normalisation, aggregations and rankings.
* ``plans``     - end-to-end reports and analyses composed from operators.
* ``sinks``     - text report writers with an all-or-nothing folder commit.
* ``streaming`` - incremental versions that follow newly landed files.
* ``jobs``      - one ``(spark, base_dir)`` entry point per report.
"""

__version__ = "0.1.0"
