"""fleetstats: a Spark warehouse for IT-operations data.

Host metric samples, web access logs, alert tickets and a host inventory pass
through four layers of Parquet tables: raw landing (``ods_``), cleaned detail
(``dwd_``), daily summaries (``dws_``) and report-ready tables (``ads_``).
Every transformation is a DataFrame function, so Catalyst plans the whole
chain and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
