"""affinity: distributed analytics for user-item interaction data on Spark.

Sub-packages:

* ``sources``   - readers and writers for tables, CSV, JSON and text reports
* ``functions`` - column expressions shared by the operators
* ``operators`` - DataFrame-to-DataFrame building blocks (relational, itemsets,
                  similarity, collaborative filtering, metrics, graph)
* ``plans``     - named analyses composed from the operators over a table folder
* ``streaming`` - Structured Streaming runners for the post and ID feeds
"""

__version__ = "0.1.0"
