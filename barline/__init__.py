"""barline: market time-series analytics on Spark DataFrames.

Price bars for many symbols are cleaned, resampled and enriched with technical
indicators; every bar is labelled by the direction of the next one; classifiers
are trained per symbol; submitted signals are scored with classification
metrics and compounded equity curves against buy-and-hold.

Every operator is a function ``DataFrame -> DataFrame`` over a long table keyed
by ``(symbol, ts)``, so one Spark job handles any number of series at once.
"""

__version__ = "0.1.0"
