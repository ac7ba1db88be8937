"""Structured Streaming versions of the customer ETL and the monitors.

Every sink is written from ``foreachBatch`` in a way that makes replaying a
micro-batch harmless: upserts keep the survivor under a total order, running
counts record the last batch folded in and skip it when it comes again, and
appends go to a partition named after the batch id that a replay overwrites
(dynamic partition overwrite). With the checkpoint recording which input
files were consumed, a restart neither loses nor double-applies input.
"""
