"""cardflow: monthly card-funnel reporting on Spark.

Marts, dashboard views, data-quality checks, incremental and streaming refreshes over
card proposals, accounts and purchases, written as DataFrame plans.
"""

__version__ = "0.1.0"
