"""wardbook: encounter analytics on Spark.

Raw admission lines go through a single-pass quality gate (type, validate,
derive, quarantine under the first failing rule, flag suspect money) and the
clean encounter table then answers the dashboard questions: headline figures,
monthly trends, ranked facilities, condition and demographic distributions,
billing statistics with IQR outliers, test-result matrices, reconciliation
checks, precomputed answers for stored filter requests, and a streaming ingest.

Every operator is a DataFrame function over built-in Spark expressions. Nothing
collects rows to the driver; wide operations shuffle on their keys and are
pre-aggregated map-side. One row is one admission: nothing links or counts
persons.

Packages:
    sources    readers for intake tables and CSV files, required-column check
    functions  column expressions (text cleaning, strict parsing, rounding)
    operators  generic, column-parameterised operators (gate, ranking,
               quantiles, shares, trends, histograms, checks)
    plans      the encounter domain: ingest, filters, dashboard queries,
               billing, request validation, checks, bundles, jobs
    streaming  the ingest gate and running counts as Structured Streaming jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
