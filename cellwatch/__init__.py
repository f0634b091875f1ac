"""cellwatch: anomaly detection for telecom call detail records (CDRs) on Spark.

Records are reduced to two features, total activity and UTC hour of day, and
scored either by their squared distance to the nearest centre of a k-means
detector or by a random forest trained to tell real traffic from synthetic
traffic.  Every step is a DataFrame transformation, so the same code scores a
bounded table and a Structured Streaming source.

Sub-packages:

* ``functions`` - column expressions (features, time labels, JSON, parsing).
* ``sources``   - readers and writers: tables, TSV day files, topics, stores.
* ``operators`` - DataFrame operators (scoring, sampling, indexing, models).
* ``streaming`` - streaming jobs built from the operators.
* ``plans``     - complete jobs that read a data folder and return a result.
"""

__version__ = "0.1.0"
