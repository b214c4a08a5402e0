"""starhouse: a sales warehouse and sales analytics built on Spark DataFrames.

Raw CRM/ERP extracts are loaded as a raw layer (bronze), cleaned into a clean
layer (silver), modelled as a star schema (gold) and analysed with plain
DataFrame plans.  Every transformation is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst optimises it and the
same code runs on one machine or a cluster.
"""

__version__ = "0.1.0"
