"""Order-fulfilment reporting on Spark.

Selects recently updated order items, enriches them with retail-app store,
product, legacy-commission and effective-dated commission lookups, classifies
them by sales channel, delivery promise and fulfilment model, measures lead
times and ageing in working days, and loads the wide reporting table into a
stage. Everything runs as DataFrame plans; see :mod:`order_mart.plans`.
"""

__version__ = "0.1.0"
