"""Runnable jobs: each reads the shop tables stored under a folder and returns a DataFrame.

Every function here takes ``(spark, root)``, where ``root`` is the folder holding
one ``<table>.parquet`` per shop table.
"""
