"""Named reports: each reads the monitored tables under one folder and runs a
detector with its standard parameters.  Signature: ``(spark, tables_root)``.
"""
