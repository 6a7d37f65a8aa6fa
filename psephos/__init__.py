"""psephos: election analytics as Spark DataFrame jobs.

Raw election results, candidate affidavits, census abstracts, stored affidavit
web pages and open-data API pages go through bronze (typed raw), silver
(cleaned, canonical, deduplicated) and gold (joined features) layers. On top
of the layers sit the dashboard and notebook analytics, data-quality checks,
descriptive statistics and a win-probability random forest with batch scoring.

Every operator takes and returns DataFrames; the work is planned by Catalyst
and runs on the cluster. Only page parsing (HTML tables, workbooks) runs
Python on executors, batched through Arrow.
"""

__version__ = "0.1.0"
