"""Ready-made queries over a warehouse folder.

:class:`tidemart.plans.warehouse.Warehouse` composes the operators over one folder of
raw tables; the module-level functions there take ``(spark, root)`` plus report
parameters and return lazy DataFrames.
"""
