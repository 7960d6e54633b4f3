"""tessera: batch and streaming analytics jobs written as Spark DataFrame plans.

The library turns raw retail sales lines into a star schema, a denormalised
customer-invoice table and rollups, answers customer, product and revenue
questions on either layout, and runs a set of classic batch jobs: filtered word
count, quality-filtered monthly averages, an author lookup join, dense and
sparse matrix-vector products, least squares through the normal equations and
user-defined map/reduce.

Sub-packages:

* ``sources``    readers and writers (text, delimited text, CSV, JDBC, keyed tables)
* ``functions``  column expressions shared by several operators
* ``operators``  reusable DataFrame -> DataFrame operators
* ``plans``      end-to-end jobs over named input tables
* ``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
