"""Jobs and queries, each a function of ``(spark, tables_dir)`` or of input DataFrames.

``hits`` and ``landing``: clickstream analytics; ``ingest``: incremental ingest and its ledger;
``feed``: feed parse modes; ``decisions`` and ``reason_profiles``: quote XML; ``notes``;
``invoices``; ``stock``.
"""
