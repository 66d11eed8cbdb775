"""queuelens: Spark jobs for public-service queue and case-handling data.

Uploaded case files are staged, validated and loaded into a snowflake
warehouse; the warehouse feeds semantic KPIs, dashboard tables and a
decision-tree model of the congestion level.  Every operator is a
DataFrame-to-DataFrame function built from Spark SQL expressions, so the
work is planned by Catalyst and runs on the cluster.
"""

__version__ = "0.1.0"
