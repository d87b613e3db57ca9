"""shoplake: the back office of a subscription web shop as Spark jobs.

Shop documents (orders, subscriptions, customers, products), CSV exports, stock
feeds, fulfilment batches, webhook deliveries, CRM contacts and monitoring probes
are turned into warehouse tables, serving tables, audits, invoices, CRM updates
and health reports. Every job is a DataFrame-to-DataFrame function; the
``plans`` package wires them to tables read from a folder of Parquet files.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (pandas UDFs, stateful stream
# handlers) are shipped by value, so executors need not have this package
# installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
