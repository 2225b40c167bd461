"""Order analytics on Apache Spark, using a medallion architecture.

Orders land raw in *bronze*, are cleaned and enriched in *silver* and are aggregated in *gold*.

- ``functions``: column expressions, including the business rules.
- ``operators``: ``DataFrame -> DataFrame`` transformations and reports.
- ``sources``: tables, environments, landing files and synthetic orders.
- ``plans``: batch jobs that read and write an environment's tables.
- ``streaming``: streaming jobs that keep tables up to date.
- ``models``: segmentation, risk scoring and forecasting.
- ``queries``: entry points for running each job and report on a directory of source tables.
- ``llm``: optional text corpus preprocessing, not imported by any other subpackage.
"""

__version__ = "0.1.0"
