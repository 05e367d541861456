"""payrisk: Spark-native detection of rare suspicious payments.

The package audits a payments table for label leakage, cleans it, derives
balance and amount features, makes exact stratified splits, handles class
imbalance (class weights or SMOTENC), trains MLlib candidates, evaluates them
with imbalance-aware metrics, freezes a model and alert threshold, explains
its scores and builds ranked alert queues for human reviewers.

Layout:
    functions/  column expressions and ordering helpers (pure Column logic)
    sources/    table readers, CSV landing feeds, model bundles
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs over a data folder, one per report
    streaming/  Structured Streaming versions of the ingest and monitors
"""

__version__ = "0.1.0"
