"""Tillhouse: a retail star-schema warehouse on PySpark.

Packages are organized by pipeline stage: ``sources`` reads and writes data, ``staging`` ingests raw
files, ``quality`` validates them, ``warehouse`` builds the star schema, and ``analytics`` and ``models``
provide reporting and modeling. ``plans`` and ``streaming`` orchestrate these stages as restartable
jobs. ``functions`` and ``operators`` contain shared column expressions and DataFrame operators.
"""

__version__ = "0.1.0"
