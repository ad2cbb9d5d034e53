"""Runnable jobs: each reads the stored topics from a data folder and returns its result.

Every job takes ``(spark, data_dir)``. Jobs that store a stage (signal tables,
alert tables, quarantine, archive) write it under the session's store folder
(see ``roadsense.session``) and return the stored rows read back.
"""
