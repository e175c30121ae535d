"""cirrus: a PySpark engine for cleaning, summarising and publishing weather readings.

Every step is a ``DataFrame -> DataFrame`` operator (``cirrus.operators``) built from
Spark's own expressions (``cirrus.functions``).  Readers live in ``cirrus.sources``,
writers and target tables in ``cirrus.sinks``, whole jobs in ``cirrus.plans`` and
continuous jobs in ``cirrus.streaming``.
"""

__version__ = "0.1.0"
