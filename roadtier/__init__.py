"""roadtier: traffic-incident records refined into tiered tables, features and predictions.

The library is a set of lazy DataFrame operators (``operators``), Column builders
(``functions``), readers and writers (``sources``), Structured Streaming jobs
(``streaming``) and composite jobs and reports (``plans``). Every job takes the
session and its input and output folders as arguments.
"""

__version__ = "0.1.0"
