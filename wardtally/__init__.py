"""wardtally: periodic hospital billing and visit reports as Spark jobs.

The package turns raw hospital tables (visits, service lines, medicine bills,
receipts, appointments and their code lists) into three operational reports:
a line-level revenue ledger, a payment-approval summary and a patient
follow-up call list.  Every report is one lazy DataFrame plan; nothing is
collected to the driver.

Layout:

* ``sources``   - table reads with declared schemas, audits, JDBC and SQL input.
* ``functions`` - column expressions: labels, sentinels, dates, text.
* ``operators`` - reusable DataFrame operators: filters, joins, windows,
  aggregates.
* ``plans``     - the building blocks and reports built from the operators.
* ``sinks``     - table loads: append, overwrite with swap, chunked files,
  slice-partitioned loads.
* ``streaming`` - Structured Streaming versions of the ledger inputs.
"""

__version__ = "0.1.0"
