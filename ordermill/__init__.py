"""Order analytics for an online shop, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared table schemas, scans, snapshots and table writers.
* ``functions`` - column expressions: money arithmetic, repeatable draws, text and time helpers.
* ``operators`` - DataFrame-to-DataFrame building blocks: reports, integrity rules, generators.
* ``plans``     - runnable jobs that read the shop tables from a folder and return a DataFrame.
* ``streaming`` - Structured Streaming jobs: live boards and sign-up ingestion.
"""

__version__ = "0.1.0"
