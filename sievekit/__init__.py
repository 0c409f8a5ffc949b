"""sievekit: dataset preparation, curation and evaluation jobs on Apache Spark.

Every job is an ordinary DataFrame program: tables go in, tables come out,
and Catalyst plans the work.  Sub-packages:

* ``sources``    - table loading, revision merging and annotation file formats
* ``functions``  - Column expressions (box geometry, probability arrays, hashing, labels)
* ``operators``  - reusable DataFrame operators (suppression, matching, curves, ranks, ...)
* ``plans``      - whole jobs over a folder of tables, one function per job
* ``streaming``  - Structured Streaming versions of the detection, video and page jobs
"""

__version__ = "0.1.0"
